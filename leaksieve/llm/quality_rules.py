"""Rule-based quality filtering on document length, repetition and distance from a language profile."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.llm.frames import with_struct_fields, workspace
from leaksieve.llm.text_statistics import (
    count_character_classes,
    compute_histograms,
    repeated_lines,
    words_in_repeats,
)
from leaksieve.llm.words import (
    WordBatch,
    count_docs_by_language,
    make_text_udf,
    count_words_by_language,
)
from leaksieve.operators.ordering import top_per_group
from leaksieve.session import ship_with_tasks

ship_with_tasks(__name__)

_RESULT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, profile_lang string, char_distance double, word_distance double"""


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class and word distributions. The last ``word_shares`` bin covers uncommon words."""

    lang: str
    class_shares: np.ndarray
    common_words: tuple[str, ...]
    word_shares: np.ndarray

    def distances(
        self, class_counts: np.ndarray, words: WordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's Jensen-Shannon distances from this profile, by character class and by common word."""
        indices = pc.index_in(
            words.vocabulary, pa.array(self.common_words, words.vocabulary.type)
        )
        bins = indices.fill_null(len(self.common_words)).to_numpy()[words.codes]
        counts = compute_histograms(
            words.rows, bins, (words.texts, len(self.word_shares))
        )
        return jensen_shannon_distance(
            class_counts, self.class_shares
        ), jensen_shannon_distance(counts, self.word_shares)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy. Distances are Jensen-Shannon distances in [0, 1]."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_char_distance: float = 0.15
    max_word_distance: float = 0.3
    common_words: int = 24
    min_profile_documents: int = 5

    def learn_profiles(self, docs: DataFrame) -> list[LanguageProfile]:
        """Profile each ``lang`` that has at least ``min_profile_documents`` texts of ``min_words`` or more words.

        Common words are counted over all of the language's texts. Each character class uses its median
        proportion across texts that meet the minimum length, so low-quality outliers do not bias it.
        """
        texts = docs.select("lang", "text").where("lang IS NOT NULL")
        if not count_docs_by_language(texts):
            return []
        class_stats_udf = make_text_udf(
            _compute_class_per_mille, "n_words bigint, per_mille array<bigint>"
        )
        medians = (
            with_struct_fields(texts, class_stats_udf("text"))
            .where(F.col("n_words") >= max(self.min_words, 1))
            .select("lang", F.posexplode("per_mille"))
            .groupBy("lang", "pos")
            .agg(F.median("col"), F.count("*").alias("documents"))
            .where(F.col("documents") >= self.min_profile_documents)
        )
        class_medians = defaultdict(list)
        top_counts = defaultdict(dict)
        for lang, _, median, _ in sorted(medians.collect()):
            class_medians[lang].append(median)
        with workspace(docs.sparkSession) as store:
            word_counts = store(count_words_by_language(texts))
            totals = dict(word_counts.groupBy("lang").sum("n").collect())
            top_words = top_per_group(
                word_counts, ["lang"], [F.desc("n"), "word"], self.common_words
            )
            for lang, word, n, _ in sorted(top_words.collect()):
                top_counts[lang][word] = n
        return [
            LanguageProfile(
                lang,
                _normalise_counts(np.array(class_medians[lang])),
                tuple(top_counts[lang]),
                _normalise_counts(
                    np.array(
                        [
                            *top_counts[lang].values(),
                            totals[lang] - sum(top_counts[lang].values()),
                        ]
                    )
                ),
            )
            for lang in class_medians
            if lang in totals
        ]

    def judge(self, docs: DataFrame, profiles: Sequence[LanguageProfile]) -> DataFrame:
        """Evaluate the rules and add their metrics, ``base_failed``, ``kept`` and the profile distances.

        Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
        characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
        ``n_repeat_words`` the words covered by repeated trigrams. ``base_failed`` flags texts that are
        too short or have too many repeated words. Other texts are ``kept`` unless either distance
        exceeds its threshold by more than the sampling noise allowance for their length.

        Each text is compared with the profile for its ``lang``. If ``lang`` is null or has no profile,
        the profile with the smallest word distance is used, with ties going to the first. If there are
        no profiles, distances are null and only the base rules apply. Null text is treated as empty
        and fails. Long texts are not truncated, and identical rows get identical results.
        """
        rules_udf = make_text_udf(
            lambda texts, langs: self._judge(texts, langs, profiles), _RESULT_SCHEMA
        )
        return with_struct_fields(docs, rules_udf("text", F.col("lang").cast("string")))

    def _judge(
        self, texts: pa.Array, langs: pa.Array, profiles: Sequence[LanguageProfile]
    ) -> dict:
        words = WordBatch.of(texts)
        word_counts = words.sizes()
        repeat_counts = words_in_repeats(words)
        base_failed = (word_counts < self.min_words) | (
            100 * repeat_counts > self.max_repeated_percent * word_counts
        )
        base_result = {
            "n_words": word_counts,
            "word_chars": words.total(pc.utf8_length(words.vocabulary)),
            "n_symbols": words.total(
                pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
            ),
            "n_dup_lines": repeated_lines(texts),
            "n_repeat_words": repeat_counts,
            "base_failed": base_failed,
            "kept": ~base_failed,
        }
        if not profiles:
            return base_result | dict.fromkeys(
                ("profile_lang", "char_distance", "word_distance"), [None] * len(texts)
            )
        class_counts = count_character_classes(texts)
        normalised = words.folded().lettered()
        char_dist, word_dist = np.stack(
            [profile.distances(class_counts, normalised) for profile in profiles],
            axis=2,
        )
        profile_langs = pa.array([profile.lang for profile in profiles], langs.type)
        declared = pc.index_in(langs, profile_langs).fill_null(-1).to_numpy()
        selected = np.where(declared >= 0, declared, word_dist.argmin(axis=1))
        char_dist = char_dist[np.arange(len(texts)), selected]
        word_dist = word_dist[np.arange(len(texts)), selected]
        # Characters within a word are not independent, so use the word count as the sample size for both histograms.
        within_limits = _is_within_limit(
            char_dist, self.max_char_distance, class_counts.shape[1], word_counts
        )
        within_limits &= _is_within_limit(
            word_dist, self.max_word_distance, self.common_words + 1, word_counts
        )
        distances = {
            "profile_lang": profile_langs.take(selected),
            "char_distance": char_dist,
            "word_distance": word_dist,
        }
        return base_result | distances | {"kept": within_limits & ~base_failed}


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the base-2 distance of each row of ``counts`` from the ``expected`` distribution; 1 for all-zero rows."""
    observed = _normalise_counts(counts)
    divergence = (
        _entropy((observed + expected) / 2)
        - (_entropy(observed) + _entropy(expected)) / 2
    )
    return np.where(counts.any(axis=-1), np.sqrt(divergence.clip(0, 1)), 1.0)


def _is_within_limit(
    distances: np.ndarray, limit: float, num_bins: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Check distances against ``limit``, allowing twice the expected sampling divergence to protect short texts."""
    sampling_divergence = (num_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))
    return distances**2 <= limit**2 + 2 * sampling_divergence


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _compute_class_per_mille(texts: pa.Array) -> dict:
    per_mille = np.rint(
        1000 * _normalise_counts(count_character_classes(texts))
    ).astype(np.int64)
    return {"n_words": WordBatch.of(texts).sizes(), "per_mille": list(per_mille)}
