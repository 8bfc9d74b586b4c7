"""A Bradley-Terry quality classifier trained on pairwise document preferences.

Each document's strength is a linear function of its features. The probability that one document is
preferred to another is the logistic function of their strength difference. Documents below a given
quantile of the corpus's strength distribution are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaksieve.llm.frames import with_struct_fields
from leaksieve.llm.text_statistics import (
    CHARACTER_CLASSES,
    count_character_classes,
    count_distinct_words,
    repeated_lines,
    words_in_repeats,
)
from leaksieve.llm.words import WordBatch, make_text_udf
from leaksieve.session import ship_with_tasks

ship_with_tasks(__name__)

FEATURES = (
    *(f"{name}_characters" for name in CHARACTER_CLASSES),
    "short_words",
    "long_words",
    "capital_words",
    "plain_words",
    "letterless_words",
    "words_seen_before",
    "words_said_twice",
    "words_in_repeats",
    "repeated_lines",
    "lines_per_word",
    "length",
)
# Score of a document whose strength equals the ranker's threshold.
PASS_THRESHOLD = 0.7
# Training sample limits: documents per label, and total preference pairs.
MAX_EXAMPLES = 5_000
MAX_PAIRS = 50_000

_PAIRS_PER_EXAMPLE = 8
_SCORE_BINS = 2**16


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` array with the ``FEATURES`` of the full ``text``, each in [0, 1]. Null counts as empty."""
    return with_struct_fields(
        docs, make_text_udf(_compute_features, "features array<double>")("text")
    )


def build_preference_pairs(
    labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Build ``winner, loser`` pairs from documents with ``quality`` 1 and 0, ignoring other labels.

    Up to ``max_examples`` documents per label are sampled by ID hash. Each winner is assigned eight
    losers round-robin, so the pair count is linear in the number of examples.
    """

    def sample_examples(quality: int, id_col: str) -> DataFrame:
        ids = (
            labels.where(F.col("quality") == quality)
            .select(F.col("doc_id").alias(id_col))
            .dropna()
            .distinct()
        )
        sort_keys = [F.xxhash64(id_col), id_col]
        row_index = F.row_number().over(Window.orderBy(*sort_keys)) - 1
        return (
            ids.orderBy(*sort_keys).limit(max_examples).withColumn("place", row_index)
        )

    losers = sample_examples(0, "loser")
    pair_index = f"explode(sequence(place * {_PAIRS_PER_EXAMPLE}, (place + 1) * {_PAIRS_PER_EXAMPLE} - 1)) AS turn"
    winners = sample_examples(1, "winner").selectExpr("winner", pair_index)
    assignments = winners.withColumn("place", F.col("turn") % max(losers.count(), 1))
    return assignments.join(losers, "place").select("winner", "loser").distinct()


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranker with one weight per entry in ``FEATURES`` and a minimum passing strength."""

    weights: tuple[float, ...]
    threshold: float = 0.0

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        preferences: DataFrame,
        max_pairs: int = MAX_PAIRS,
        l2_penalty: float = 1e-3,
    ) -> QualityRanker:
        """Fit L2-regularised logistic regression on the feature differences of ``winner, loser`` pairs.

        Trains on the ``max_pairs`` lowest-hash pairs that have both documents in ``features_df``.
        If there are no pairs, all weights are 0 and every document passes.
        """
        winners = features_df.selectExpr("doc_id AS winner", "features AS better")
        losers = features_df.selectExpr("doc_id AS loser", "features AS worse")
        pairs = (
            preferences.select("winner", "loser")
            .join(winners, "winner")
            .join(losers, "loser")
        )
        sample = pairs.selectExpr(
            "xxhash64(winner, loser) AS lot",
            "zip_with(better, worse, (a, b) -> a - b) gap",
        )
        arrow_diffs = sample.orderBy("lot", "gap").limit(max_pairs).toArrow()["gap"]
        diffs = pc.list_flatten(arrow_diffs).to_numpy().reshape(-1, len(FEATURES))
        return cls(tuple(_fit_newton(diffs, l2_penalty).tolist()))

    @classmethod
    def from_labels(
        cls, features_df: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> QualityRanker:
        """Fit on pairs built from ``doc_id, quality`` and threshold at the quantile that best separates the labels.

        ``features_df`` is scanned several times, so materialise it first.
        """
        labelled = labels.select("doc_id", "quality").join(
            features_df.select("doc_id"), "doc_id", "left_semi"
        )
        ranker = cls.fit(features_df, build_preference_pairs(labelled, max_examples))
        return ranker.at_quantile(
            features_df, ranker.best_quantile(features_df, labels)
        )

    def best_quantile(self, features_df: DataFrame, labels: DataFrame) -> float:
        """Return the fraction of ``features_df`` to reject that minimises classification errors on ``labels``.

        Uses the midpoint of equally good cutoffs. Returns 0 unless both label classes are present.
        """
        votes = labels.groupBy("doc_id").agg(
            F.expr("count_if(quality = 0) - count_if(quality = 1) AS vote")
        )
        with_votes = features_df.select("doc_id", "features").join(
            votes, "doc_id", "left"
        )
        bins, counts, reject_votes = self._histogram(
            with_votes, F.expr("coalesce(sum(vote), 0)")
        )
        if not (reject_votes > 0).any() or not (reject_votes < 0).any():
            return 0.0
        cutoffs = bins[reject_votes != 0]
        gains = np.cumsum(reject_votes[reject_votes != 0])
        best = gains[:-1].argmax()
        return (
            0.0
            if gains[best] <= 0
            else counts[bins <= cutoffs[best : best + 2].mean()].sum() / counts.sum()
        )

    def at_quantile(self, features_df: DataFrame, quantile: float) -> QualityRanker:
        """Return a ranker whose threshold rejects the bottom ``quantile`` of ``features_df`` by strength.

        Strengths are bucketed into 65,536 bins. All documents in the bin containing the quantile pass.
        """
        if not 0 <= quantile < 1:
            raise ValueError("quantile must be at least 0 and below 1")
        bins, counts = self._histogram(features_df)
        if not len(bins):
            return self
        first_passing = np.searchsorted(
            np.cumsum(counts)[:-1], round(quantile * counts.sum()), side="right"
        )
        cutoff = (
            (bins[first_passing - 1] + 1 + bins[first_passing]) / 2
            if first_passing
            else bins[0] - 1
        )
        return replace(self, threshold=float(cutoff * self._bin_width()))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``score`` (in [0, 1], increasing with strength) and ``predicted`` (1 if ``score >= PASS_THRESHOLD``).

        Scores depend only on the features, so identical texts score the same. Null and empty texts are also scored.
        """
        odds_against = (
            F.exp(self.threshold - self._strength())
            * (1 - PASS_THRESHOLD)
            / PASS_THRESHOLD
        )
        score = 1 / (1 + odds_against)
        return features_df.withColumns(
            {"score": score, "predicted": (score >= PASS_THRESHOLD).cast("int")}
        )

    def _strength(self) -> Column:
        return sum(
            F.col("features")[index] * weight
            for index, weight in enumerate(self.weights)
        )

    def _bin_width(self) -> float:
        return max(sum(map(abs, self.weights)), 1) / _SCORE_BINS

    def _histogram(self, features_df: DataFrame, *extra_aggs: Column) -> np.ndarray:
        """Return the sorted non-empty strength bins, their document counts and the ``extra_aggs`` per bin."""
        histogram = features_df.groupBy(
            F.floor(self._strength() / self._bin_width())
        ).agg(F.count("*"), *extra_aggs)
        return (
            np.array(sorted(histogram.collect()), np.int64)
            .reshape(-1, 2 + len(extra_aggs))
            .T
        )


def _fit_newton(diffs: np.ndarray, l2_penalty: float) -> np.ndarray:
    weights = np.zeros(diffs.shape[1])
    num_pairs = max(len(diffs), 1)
    for _ in range(100):
        error_prob = (1 - np.tanh(diffs @ weights / 2)) / 2
        gradient = l2_penalty * weights - diffs.T @ error_prob / num_pairs
        hessian = (
            l2_penalty * np.eye(len(weights))
            + (diffs.T * (error_prob * (1 - error_prob))) @ diffs / num_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _compute_features(texts: pa.Array) -> dict:
    """Compute each text's feature vector, taking the square root of ratios to stabilise their variance."""
    words = WordBatch.of(texts)
    class_counts = count_character_classes(texts)
    word_counts = words.sizes()
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    line_counts = pc.count_substring(texts, "\n").to_numpy() + 1
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(words.rows) == 0)
    word_stats = [
        words.total(word_lengths <= 3),
        words.total(word_lengths >= 20),
        words.total(pc.utf8_is_upper(words.vocabulary)),
        words.total(pc.utf8_is_alpha(words.vocabulary)),
        word_counts - words.lettered().sizes(),
        word_counts - count_distinct_words(words),
        np.bincount(words.rows[1:][repeats_previous], minlength=len(texts)),
        words_in_repeats(words),
    ]
    ratios = np.column_stack(
        [
            class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1),
            np.column_stack(word_stats) / np.maximum(word_counts, 1)[:, None],
            repeated_lines(texts) / line_counts,
            line_counts / np.maximum(word_counts, line_counts),
        ]
    )
    return {
        "features": list(
            np.column_stack([np.sqrt(ratios), np.tanh(np.log1p(word_counts) / 8)])
        )
    }
