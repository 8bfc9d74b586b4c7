"""Mask a DataFrame's text column with the detector chain.

Masking uses only built-in expressions, so it needs no shuffle or Python worker and runs unchanged on
streams. Every operator here replaces the text column, so raw text is not passed downstream.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaksieve.functions import masking
from leaksieve.functions.detectors import LABELS, STEPS, Detector
from leaksieve.functions.text import (
    SAMPLE_PADDING,
    ZERO_WIDTH,
    is_non_blank,
    normalise,
    sha256,
    trim_white_space,
)
from leaksieve.operators.columns import evaluate_once, quoted

DEFAULT_SALT = "audit:"

_TEXT = "_text"

# Normalised text contains no zero-width characters, so these two are safe to use as sentinels. The
# detectors treat them like a placeholder's brackets: not a word, whitespace or quote character.
_SPAN_MARK, _SPAN_FILL = ZERO_WIDTH[:2]
_FIRST_STEP_MARK = 0xE000


def filter_non_blank_samples(samples: DataFrame) -> DataFrame:
    """Return the samples whose ``text`` is not blank, with the text trimmed."""
    text = F.col("text")
    return samples.where(is_non_blank(text, SAMPLE_PADDING)).withColumn(
        "text", trim_white_space(text, SAMPLE_PADDING)
    )


def redact(
    df: DataFrame, column: str = "text", *, normalised: bool = True
) -> DataFrame:
    """Mask sensitive values in ``column`` and replace it with three columns.

    ``redacted`` is the masked text, ``found`` maps each label to its replacement count, with sorted
    keys and no zeros, and ``total`` is their sum. Null text yields null, an empty map and 0.

    Filter ``df`` before this call. Spark treats the normalisation as non-deterministic, so it does not
    push later filters down to the scan.
    """
    other_cols = _other_columns(df, column)
    masked = _with_prepared_text(df, column, normalised).select(
        *other_cols, _apply_masking_chain()
    )
    return masked.select(
        *other_cols, "redacted", _hit_counts_by_label(), F.expr("size(_hits) AS total")
    )


def mask_samples(samples: DataFrame) -> DataFrame:
    """Apply ``redact`` to all non-blank samples, without deduplicating them."""
    return redact(filter_non_blank_samples(samples))


def count_redactions(labels: Sequence[str]) -> Column:
    """Sum the replacement counts in ``found`` for the given ``labels``."""
    return F.expr(" + ".join(f"coalesce(found['{label}'], 0)" for label in labels))


def with_redactions(masked: DataFrame) -> DataFrame:
    """Add ``redactions``: the counts in ``found`` as compact JSON, such as {"CARD":1,"IP":2}."""
    return masked.withColumn("redactions", F.to_json("found"))


def findings(
    df: DataFrame,
    column: str = "text",
    salt: str = DEFAULT_SALT,
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Return one row per replacement: ``step, hit_no, label, value_length, fingerprint``.

    The fingerprint is a salted hash of the matched value; the value itself is not returned. The chain
    stops after the last step that detects one of ``labels``.
    """
    other_cols = _other_columns(df, column)
    last_step = max(step for step, detector in STEPS if detector.label in labels)
    return (
        _with_prepared_text(df, column)
        .select(*other_cols, _apply_masking_chain(last_step))
        .selectExpr(*other_cols, "inline(_hits)")
        .select(
            *other_cols,
            "step",
            "hit_no",
            _step_label(),
            F.expr("length(value) AS value_length"),
            sha256(F.col("value"), salt).alias("fingerprint"),
        )
        .where(F.col("label").isin(*labels))
    )


def extract_candidates(
    df: DataFrame, detector: Detector, column: str = "text"
) -> DataFrame:
    """Return one row per regex match of ``detector`` in the normalised, unmasked text: ``hit_no, value``."""
    other_cols = _other_columns(df, column)
    candidates = F.regexp_extract_all(_TEXT, F.lit(detector.regex), 0)
    return (
        _with_prepared_text(df, column)
        .select(*other_cols, F.posexplode(candidates).alias("_place", "value"))
        .selectExpr(*other_cols, "_place + 1 AS hit_no", "value")
    )


def run_detectors(df: DataFrame, column: str = "text") -> DataFrame:
    """Run each detector independently and return ``step, label, hits`` per text and matching detector."""
    other_cols = _other_columns(df, column)
    hit_counts = _with_prepared_text(df, column).select(
        *other_cols, F.inline(_standalone_hits())
    )
    return hit_counts.select(*other_cols, "step", _step_label(), "hits")


def count_hits_by_step(df: DataFrame, column: str = "text") -> DataFrame:
    """Count hits per text and step, both independently (as in ``run_detectors``) and chained (``in_chain``)."""
    other_cols = _other_columns(df, column)
    chained_counts = """
        transform(array_distinct(_hits.step), step ->
            (step AS step, size(filter(_hits, hit -> hit.step = step)) AS hits))
    """
    return (
        _with_prepared_text(df, column)
        .select(*other_cols, _standalone_hits().alias("_alone"), _apply_masking_chain())
        .selectExpr(
            *other_cols,
            f"explode(map(false, _alone, true, {chained_counts})) AS (in_chain, _tallies)",
        )
        .selectExpr(*other_cols, "in_chain", "inline(_tallies)")
    )


def spans(df: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Return the spans that ``redact`` masks, as 0-based code point offsets into the normalised text.

    The chain runs with length-preserving masks, so offsets never shift, and a match that contains
    an earlier one overwrites it. Rows are deduplicated on ``key``.
    """
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_offset = (
        F.sum("piece.length").over(preceding_window) + F.col("place") - 1
    ).cast("int")
    return (
        evaluate_once(_with_prepared_text(df, column), [key], pieces=_split_at_masks())
        .where("size(pieces) > 1")
        .dropDuplicates([key])
        .selectExpr(key, "posexplode(pieces) AS (place, piece)")
        .select(key, "place", start_offset.alias("span_start"), "piece.*")
        .where("place > 0")
        .select(
            key, "span_start", F.expr("span_start + width AS span_end"), _step_label()
        )
    )


def _other_columns(df: DataFrame, column: str) -> list[str]:
    return [quoted(name) for name in df.columns if name != column]


def _with_prepared_text(
    df: DataFrame, column: str, normalised: bool = True
) -> DataFrame:
    prepare = normalise if normalised else masking.unnormalised
    return df.withColumn(_TEXT, prepare(F.col(quoted(column))))


# The expressions below are large, so each is built once and cached.


@cache
def _apply_masking_chain(last_step: int = len(STEPS)) -> Column:
    """Build ``redacted`` and ``_hits`` with a generator expression, as in ``evaluate_once``."""
    chain_result = masking.run_chain(F.col(_TEXT), STEPS[:last_step])
    return F.inline(F.array(chain_result)).alias("redacted", "_hits")


@cache
def _hit_counts_by_label() -> Column:
    hits = F.col("_hits")
    return (
        F.when(F.size(hits) > 0, masking.count_hits_by_label(hits))
        .otherwise(F.create_map())
        .alias("found")
    )


@cache
def _step_label() -> Column:
    return masking.label_of(F.col("step")).alias("label")


@cache
def _standalone_hits() -> Column:
    return masking.run_detectors_independently(F.col(_TEXT))


@cache
def _split_at_masks() -> Column:
    """Split the masked text at each mask, returning each segment's length and its mask's step and width."""

    def build_mask(step: Column, value: Column) -> Column:
        prefixes = [
            _SPAN_MARK + chr(_FIRST_STEP_MARK + step_number) for step_number, _ in STEPS
        ]
        padding = F.repeat(F.lit(_SPAN_FILL), F.length(value) - len(prefixes[0]))
        return F.concat(F.element_at(F.lit(prefixes), step), padding)

    def parse_segment(segment: Column) -> Column:
        return F.struct(
            F.length(segment).alias("length"),
            (F.ascii(segment) - _FIRST_STEP_MARK).alias("step"),
            (F.length(F.regexp_extract(segment, rf"\A.{_SPAN_FILL}*", 0)) + 1).alias(
                "width"
            ),
        )

    masked_text = masking.run_chain(F.col(_TEXT), mask=build_mask)["text"]
    return F.transform(F.split(masked_text, _SPAN_MARK), parse_segment)
