"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Follows Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009): words have positive scores, tags negative, and the highest-scoring contiguous span
is the article. Weights are learned from how often each feature occurs in the main text of labelled pages.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.llm.frames import with_struct_fields
from leaksieve.llm.html_tokens import (
    INLINE_TAGS,
    LIST_AND_TABLE_TAGS,
    PROSE_TAGS,
    Token,
    tokens,
)
from leaksieve.llm.words import make_text_udf
from leaksieve.session import ship_with_tasks

ship_with_tasks(__name__)

# Token contexts. INSIDE/OUTSIDE are relative to the page's marked-up article. Without one, NEAR/FAR mean
# inside/outside the element containing the heading and the most prose. FLAT means the page has neither.
INSIDE = "inside"
OUTSIDE = "outside"
NEAR = "near"
FAR = "far"
FLAT = "flat"

# The prior's pseudo-count and fixed mixing weight. It keeps some weight as training never covers all sites.
_PRIOR_TOKENS = 20
_PRIOR_SHARE = 0.2
_PRIOR_CONTENT_RATES = {INSIDE: 0.999, OUTSIDE: 1e-9}


@dataclass(frozen=True)
class MainTextExtractor:
    """A main text extraction model. ``counts`` maps (context, feature) to (content tokens, total tokens)."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, pages_df: DataFrame, label_col: str | None = None
    ) -> MainTextExtractor:
        """Count features over all labelled pages in the ``html`` column.

        ``label_col`` holds a page's main text, if known. Otherwise the label is inferred from the page's
        ``article`` or ``main`` element. Pages with neither, or whose label text is not found in the page,
        are ignored. There are at most a few hundred features, regardless of the input.
        """
        label = F.col(label_col) if label_col else F.lit(None).cast("string")
        examples_df = pages_df.select(
            F.make_valid_utf8("html").alias("page"),
            F.make_valid_utf8(label).alias("label"),
        )
        schema = "setting string, feature string, hits bigint, seen bigint"
        partial_counts_df = examples_df.where("page IS NOT NULL").mapInArrow(
            _count_features, schema
        )
        count_rows = (
            partial_counts_df.groupBy("setting", "feature")
            .sum("hits", "seen")
            .collect()
        )
        return cls(
            {
                (context, feature): (hits, total)
                for context, feature, hits, total in count_rows
            }
        )

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add ``text``, the highest-scoring span of ``html``, with single spaces between words and blocks.

        Boilerplate within the span, such as an advert between two paragraphs, is removed. Null HTML and
        pages without content produce an empty string. Pages are processed in full, in linear time. Ties
        go to the first span, and identical pages produce identical text.
        """

        def extract_batch(batch):
            return {"text": [self.main_text(page) for page in batch.to_pylist()]}

        return with_struct_fields(
            pages_df, make_text_udf(extract_batch, "text string")("html")
        )

    def main_text(self, page: str) -> str:
        """Extract the main text of a single page."""
        page_tokens = list(tokens(page))
        keys = [
            (context, token.feature)
            for context, token in zip(_get_token_contexts(page_tokens), page_tokens)
        ]
        weights = {key: self.weight(*key) for key in set(keys)}
        start, stop = find_max_subarray(
            weights[key] * _size(token) for key, token in zip(keys, page_tokens)
        )
        return " ".join(
            "".join(token.text for token in page_tokens[start:stop]).split()
        )

    def weight(self, context: str, feature: str) -> float:
        """Return the content probability for a word, or the scaled log probability for a tag."""
        prior = _PRIOR_CONTENT_RATES.get(context) or _get_prior_rate(context, feature)
        hits, total = self.counts.get((context, feature), (0, 0))
        smoothed_rate = (hits + _PRIOR_TOKENS * prior) / (total + _PRIOR_TOKENS)
        rate = _PRIOR_SHARE * prior + (1 - _PRIOR_SHARE) * smoothed_rate
        return 2 * math.log(rate) if _is_tag(feature) else rate


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and exclusive end of the first maximum-sum subarray, or (0, 0) if no sum is positive."""
    best_sum = 0.0
    best_span = (0, 0)
    current_sum = 0.0
    start = 0
    for index, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, index
        current_sum += score
        if current_sum > best_sum:
            best_sum = current_sum
            best_span = (start, index + 1)
    return best_span


def _get_prior_rate(context: str, feature: str) -> float:
    """Return the prior probability that a token is content on a page without article markup."""
    name = feature.strip("<>")
    if _is_tag(feature):
        is_in_text = context == NEAR or name in PROSE_TAGS or name in INLINE_TAGS
        return (
            0.7
            if name == "a"
            else 0.9 if is_in_text else 0.6 if name in LIST_AND_TABLE_TAGS else 0.2
        )
    return (0.05 if name == "link" else 0.9 if name in PROSE_TAGS else 0.5) / (
        10 if context == FAR else 1
    )


def _is_tag(feature: str) -> bool:
    return feature[0] == "<"


def _size(token: Token) -> int:
    return 1 if _is_tag(token.feature) else token.words


def _get_token_contexts(page_tokens: list[Token]) -> list[str]:
    """Assign contexts. Article markup may wrap a teaser, so it must contain an h1 or over a third of the prose."""
    prose = [token for token in page_tokens if token.words and token.feature != "link"]
    for zone in (2, 1):
        zone_prose = [token for token in prose if token.place.zone >= zone]
        if any(token.feature == "h1" for token in zone_prose) or 3 * sum(
            map(_size, zone_prose)
        ) > sum(map(_size, prose)):
            return [
                INSIDE if token.place.zone >= zone else OUTSIDE for token in page_tokens
            ]
    return _classify_proximity(page_tokens)


def _classify_proximity(page_tokens: list[Token]) -> list[str]:
    words_per_container, first_indices = Counter(), {}
    for index, token in enumerate(page_tokens):
        if token.words and token.feature != "link":
            words_per_container[token.place.box] += token.words
            first_indices.setdefault(token.feature, index)
    if not words_per_container:
        return [FLAT] * len(page_tokens)
    ((largest_container, word_count),) = words_per_container.most_common(1)
    heading_idx = [
        first_indices[name] for name in ("h1", "h2") if name in first_indices
    ][:1]
    if not heading_idx and 2 * word_count < words_per_container.total():
        return [FLAT] * len(page_tokens)
    content_idx = heading_idx + [
        index
        for index, token in enumerate(page_tokens)
        if token.place.box == largest_container
    ]
    start, stop = min(content_idx), max(content_idx) + 1
    ancestor = min(
        (token.place for token in page_tokens[start:stop]),
        key=lambda element: element.depth,
    )
    if ancestor.name in ("", "html", "body"):
        return [FLAT] * len(page_tokens)
    while start and page_tokens[start - 1].place.depth >= ancestor.depth:
        start -= 1
    while stop < len(page_tokens) and page_tokens[stop].place.depth >= ancestor.depth:
        stop += 1
    return [FAR] * start + [NEAR] * (stop - start) + [FAR] * (len(page_tokens) - stop)


def _label_tokens(page_tokens: list[Token], label: str | None) -> list[bool | None]:
    """Return whether each token is in the main text. Without a usable label, no token is marked True.

    Tags at either boundary of the label text are ambiguous, so they are marked None.
    """
    if label is None:
        return [context == INSIDE for context in _get_token_contexts(page_tokens)]
    compact_label = "".join(label.split())
    compact_texts = ["".join(token.text.split()) for token in page_tokens]
    start = "".join(compact_texts).find(compact_label)
    stop = start + len(compact_label)
    return [
        (
            None
            if not text and end in (start, stop)
            else 0 <= start < end and end - len(text) < stop
        )
        for text, end in zip(compact_texts, accumulate(map(len, compact_texts)))
    ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per context. Tokens also count under NEAR/FAR and FLAT, to generalise to unmarked pages."""
    token_counts = Counter()
    for batch in batches:
        for page, label in zip(batch["page"], batch["label"]):
            page_tokens = list(tokens(page.as_py()))
            if any(labels := _label_tokens(page_tokens, label.as_py())):
                for token, *attrs in zip(
                    page_tokens,
                    labels,
                    _get_token_contexts(page_tokens),
                    _classify_proximity(page_tokens),
                ):
                    token_counts[token.feature, *attrs] += _size(token)
    hits, totals = Counter(), Counter()
    for (feature, is_content, *contexts), count in token_counts.items():
        for context in {*contexts, FLAT} if is_content is not None else ():
            totals[context, feature] += count
            hits[context, feature] += count * is_content
    if totals:
        rows = [
            {
                "setting": key[0],
                "feature": key[1],
                "hits": hits[key],
                "seen": totals[key],
            }
            for key in totals
        ]
        yield pa.RecordBatch.from_pylist(rows)
