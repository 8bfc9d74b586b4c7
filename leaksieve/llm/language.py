"""Language identification using unigram models over the tokens of a fixed, public vocabulary.

Each language assigns a probability to every token. A word's likelihood is summed over all possible
segmentations, as in Kudo, "Subword Regularization" (2018), so no particular tokenization biases the
result towards one language. The vocabulary itself is never modified.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.llm.frames import with_struct_fields, workspace
from leaksieve.llm.segmentation import Lattice, VocabularyTrie
from leaksieve.llm.words import (
    WordBatch,
    count_docs_by_language,
    make_text_udf,
    count_words_by_language,
)
from leaksieve.session import ship_with_tasks

ship_with_tasks(__name__)

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Fraction of each language's probability mass that is spread uniformly to cover unseen tokens.
_UNIFORM_SMOOTHING = 0.01
_SCORES_PER_BATCH = 2**17


@dataclass(frozen=True)
class LanguageModel:
    """Unigram ``probabilities[token, language]`` and the training document count for each language."""

    pieces: VocabularyTrie
    languages: tuple[str, ...]
    documents: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary: str | Path | None = None, iterations: int = 3
    ) -> LanguageModel:
        """Train on the full ``text`` of all ``docs`` with a non-null ``lang``.

        The corpus is read once to count words. Expectation-maximisation (EM) then runs ``iterations``
        times over the distinct words. ``vocabulary`` is a ``.tiktoken`` file, defaulting to the
        multilingual one in ``$TOKENIZER_DIR``; it does not need to exist on the executors.
        """
        trie = VocabularyTrie.from_rank_file(
            vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        examples = docs.select("lang", "text").where(F.col("text").rlike(r"\p{L}"))
        doc_counts = count_docs_by_language(examples)
        uniform_probs = np.full((trie.size, len(doc_counts)), 1 / trie.size)
        model = cls(
            trie, tuple(doc_counts), np.array(list(doc_counts.values())), uniform_probs
        )
        if not doc_counts:
            return model
        with workspace(docs.sparkSession) as store:
            word_counts = store(count_words_by_language(examples))
            for _ in range(iterations):
                model = model._improved(word_counts)
        return model

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of ``text``, and ``score``, its posterior probability.

        Every word containing a letter is scored, without truncation. Null texts and texts with no letters
        get 'und' with score 0, as do all texts if the model had no training data. Ties go to the language
        that sorts first, and identical texts get identical results.
        """
        return with_struct_fields(
            docs,
            make_text_udf(self._identify, "lang_pred string, score double")("text"),
        )

    def _identify(self, texts: pa.Array) -> dict:
        words = WordBatch.of(texts).folded().lettered()
        if not self.languages or not len(words.vocabulary):
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        chunk_size = _SCORES_PER_BATCH // len(self.languages)
        chunks = (
            words.vocabulary[start : start + chunk_size]
            for start in range(0, len(words.vocabulary), chunk_size)
        )
        word_scores = np.vstack(
            [
                Lattice(self.pieces, chunk).log_likelihoods(self.probabilities)
                for chunk in chunks
            ]
        )
        log_joint = np.column_stack(
            [words.total(column) for column in word_scores.T]
        ) + np.log(self.documents)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_words = words.sizes() > 0
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_words, predictions, UNDETERMINED),
            "score": posterior * has_words,
        }

    def _improved(self, word_counts: DataFrame) -> LanguageModel:
        """Run one EM iteration, collecting at most one row per token and language to the driver."""
        partials = word_counts.mapInArrow(
            lambda batches: self._expected_uses(batches), "cell bigint, uses double"
        )
        totals = partials.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        expected_counts = np.zeros_like(self.probabilities)
        expected_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
        probs = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
        return replace(
            self,
            probabilities=(1 - _UNIFORM_SMOOTHING) * probs
            + _UNIFORM_SMOOTHING / self.pieces.size,
        )

    def _expected_uses(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros_like(self.probabilities)
        for batch in batches:
            language_ids = pc.index_in(
                batch["lang"], pa.array(self.languages, batch["lang"].type)
            ).to_numpy()
            lattice = Lattice(self.pieces, batch["word"])
            expected_counts += lattice.expected_uses(
                self.probabilities, language_ids, batch["n"].to_numpy()
            )
        nonzero_indices = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": expected_counts.flat[nonzero_indices]}
        )
