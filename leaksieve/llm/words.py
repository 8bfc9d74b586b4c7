"""Tokenized text batches backed by NumPy arrays, and Arrow helpers for processing them in Spark."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from leaksieve.session import ship_with_tasks

ship_with_tasks(__name__)

# Target bytes of text per kernel call, to bound memory usage. Larger documents are never split.
BATCH_BYTES = 2 * 2**20
# Models hold one table per language and are sent to every task, so cap the number of languages.
MAX_LANGUAGES = 256

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words: word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenize ``texts`` on ASCII whitespace, preserving word order."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, token_lists: pa.Array) -> WordBatch:
        """Build a batch from one token list per text, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        rows = pc.list_parent_indices(token_lists).to_numpy()
        words = cls(
            encoded.dictionary, encoded.indices.to_numpy(), rows, len(token_lists)
        )
        return words.where(pc.not_equal(words.vocabulary, ""))

    def where(self, mask: pa.Array) -> WordBatch:
        """Filter words using a boolean ``mask`` over the vocabulary."""
        vocab_mask = mask.to_numpy(zero_copy_only=False)
        if vocab_mask.all():
            return self
        word_mask = vocab_mask[self.codes]
        codes = (np.cumsum(vocab_mask) - 1)[self.codes[word_mask]]
        return WordBatch(
            self.vocabulary.filter(mask), codes, self.rows[word_mask], self.texts
        )

    def folded(self) -> WordBatch:
        """Lowercase words and strip surrounding punctuation, leaving punctuation-only words intact."""
        lowercased = pc.utf8_lower(self.vocabulary)
        stripped = pc.utf8_trim(lowercased, _PUNCTUATION)
        encoded = pc.if_else(
            pc.equal(stripped, ""), lowercased, stripped
        ).dictionary_encode()
        return WordBatch(
            encoded.dictionary,
            encoded.indices.to_numpy()[self.codes],
            self.rows,
            self.texts,
        )

    def lettered(self) -> WordBatch:
        """Keep only words that contain at least one letter."""
        return self.where(pc.match_substring_regex(self.vocabulary, r"\pL"))

    def sizes(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.rows, minlength=self.texts)

    def total(self, vocab_weights: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the word weights of each text, given one weight per vocabulary entry."""
        return np.bincount(self.rows, np.asarray(vocab_weights)[self.codes], self.texts)


def make_text_udf(kernel: Callable[..., Mapping], fields: str) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF ``f(text, *extra_cols)`` that returns a struct of ``fields``.

    ``kernel`` receives Arrow arrays with about ``BATCH_BYTES`` of text and returns one array per field.
    Null texts are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def apply_kernel(*columns):
        chunks = []
        for start, stop in _get_batch_bounds(columns[0]):
            result = kernel(*(column[start:stop] for column in columns))
            arrays = [
                pa.array(result[field.name], field.type) for field in arrow_fields
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    text_udf = F.arrow_udf(apply_kernel, schema)
    return lambda text, *extra_cols: text_udf(_sanitize_utf8(text), *extra_cols)


def count_words_by_language(docs: DataFrame) -> DataFrame:
    """Count normalised words that contain a letter, per non-null ``lang``. Returns ``lang, word, n``."""
    texts = docs.where("lang IS NOT NULL").select(
        "lang", _sanitize_utf8("text").alias("text")
    )
    partial_counts = texts.mapInArrow(
        _count_words, "lang string, word string, n bigint"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def count_docs_by_language(docs: DataFrame) -> dict[str, int]:
    """Count rows per non-null ``lang``, sorted by language. Raises if ``MAX_LANGUAGES`` is exceeded."""
    counts = (
        docs.where("lang IS NOT NULL").groupBy("lang").count().take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    return dict(sorted(counts))


def _sanitize_utf8(text: Column | str) -> Column:
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def _get_batch_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BATCH_BYTES
    )
    return pairwise([0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in _get_batch_bounds(batch["text"]):
            words = WordBatch.of(batch["text"][start:stop]).folded().lettered()
            langs = batch["lang"][start:stop].dictionary_encode()
            pairs = pa.table(
                {"lang": langs.indices.take(words.rows), "word": words.codes}
            )
            counts = pairs.group_by(["lang", "word"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            columns = {
                "lang": langs.dictionary.take(counts["lang"]),
                "word": words.vocabulary.take(counts["word"]),
                "n": counts["count_all"],
            }
            yield from pa.table(columns).to_batches()
