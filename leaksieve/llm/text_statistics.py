"""Character class and repetition statistics for batches of texts."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from leaksieve.llm.words import WordBatch
from leaksieve.session import ship_with_tasks

ship_with_tasks(__name__)

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "stop",
    "emphasis",
    "bracket",
    "symbol",
    "other",
)

# Per-character overrides take precedence over the Unicode general category mapping.
_CLASS_BY_CHARACTER = {
    **dict.fromkeys("\t\n\v\f\r", "space"),
    **dict.fromkeys("!?¡¿", "emphasis"),
    **dict.fromkeys("'\"", "bracket"),
    **dict.fromkeys("#%&*/@\\_", "symbol"),
}
_CLASS_BY_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "Z": "space",
    "Po": "stop",
    "P": "bracket",
    "S": "symbol",
}


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the code points in each of the ``CHARACTER_CLASSES``, per text."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    seen = np.zeros(code_points.max(initial=0) + 1, bool)
    seen[code_points] = True
    class_lookup = np.zeros(len(seen), np.uint8)
    class_lookup[seen] = [
        _get_class_index(chr(code_point)) for code_point in np.flatnonzero(seen)
    ]
    rows = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    return compute_histograms(
        rows, class_lookup.take(code_points), (len(texts), len(CHARACTER_CLASSES))
    )


def compute_histograms(
    rows: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Count the occurrences of each (row, bin) pair."""
    return np.bincount(rows * shape[1] + bins, minlength=shape[0] * shape[1]).reshape(
        shape
    )


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = WordBatch.from_lists(pc.split_pattern(texts, "\n"))
    lines = lines.where(pc.invert(pc.ascii_is_space(lines.vocabulary)))
    return lines.sizes() - count_distinct_words(lines)


def count_distinct_words(words: WordBatch) -> np.ndarray:
    """Count the distinct words in each text."""
    vocab_size = max(len(words.vocabulary), 1)
    return np.bincount(
        pd.unique(words.rows * vocab_size + words.codes) // vocab_size,
        minlength=words.texts,
    )


def words_in_repeats(words: WordBatch, ngram_size: int = 3) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    starts = np.flatnonzero(
        np.cumsum(words.sizes())[words.rows] - np.arange(len(words.rows)) >= ngram_size
    )
    ngram_ids = words.rows[starts]
    for offset in range(ngram_size):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.rows), bool)
    is_covered[starts[:, None] + np.arange(ngram_size)] = True
    return np.bincount(words.rows[is_covered], minlength=words.texts)


def _get_class_index(character: str) -> int:
    category = unicodedata.category(character)
    name = (
        _CLASS_BY_CHARACTER.get(character)
        or _CLASS_BY_CATEGORY.get(category)
        or _CLASS_BY_CATEGORY.get(category[0], "other")
    )
    return CHARACTER_CLASSES.index(name)
