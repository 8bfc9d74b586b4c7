"""Detector audits: overlapping matches, false positives, evasion and false negatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaksieve.functions.detectors import CARD, DETECTOR_CHAIN, passes_luhn
from leaksieve.functions.masking import label_of
from leaksieve.functions.text import drop_zero_width, is_ascii, normalize_nfkc
from leaksieve.operators.redaction import (
    extract_candidates,
    count_hits_by_step,
    redact,
    filter_non_blank_samples,
)

# Patterns in masked text that suggest a sensitive value was not redacted.
_RESIDUE_PATTERNS = {
    "digits": r"\p{Nd}{7,}+",
    "at_sign": "@(?<=[\\p{L}\\p{Nd}\N{DESERET CAPITAL LETTER LONG I}]@)(?=[\\p{L}\\p{Nd}])",
    "encoded_at": "%40",
    "key_header": "-----BEGIN",
}


def detector_hits(samples: DataFrame) -> DataFrame:
    """Count each detector's hits in isolation and after the preceding steps of the chain have run."""
    hit_counts = count_hits_by_step(
        filter_non_blank_samples(samples).select("sample_id", "text")
    ).distinct()
    all_steps = samples.sparkSession.range(1, len(DETECTOR_CHAIN) + 1, numPartitions=1)
    return (
        hit_counts.unionByName(
            all_steps.selectExpr("int(id) AS step"), allowMissingColumns=True
        )
        .groupBy("step", label_of(F.col("step")).alias("label"))
        .agg(
            F.expr("sum(if(NOT in_chain, hits, 0)) AS alone_hits"),
            F.expr("count_if(NOT in_chain) AS alone_samples"),
            F.expr("sum(if(in_chain, hits, 0)) AS chain_hits"),
            F.expr("count_if(in_chain) AS chain_samples"),
        )
    )


def card_candidates(samples: DataFrame) -> DataFrame:
    """Report the length and Luhn check result of each candidate card number, without exposing its digits."""
    return (
        extract_candidates(samples.select("sample_id", "text"), CARD)
        .withColumn("luhn_ok", passes_luhn(F.col("value")))
        .selectExpr(
            "sample_id",
            "hit_no",
            "length(translate(value, ' -', '')) AS n_digits",
            "value RLIKE '[ -]' AS separated",
            "luhn_ok",
        )
        .distinct()
    )


def evasion_report(samples: DataFrame) -> DataFrame:
    """Report samples changed by Unicode normalisation, flagging those with fewer findings without it."""
    text = F.col("text")
    evasion_candidates = (
        filter_non_blank_samples(samples.where(~is_ascii(text)))
        .select(
            "sample_id",
            "sender_id",
            (F.length(text) - F.length(drop_zero_width(text))).alias("zero_width"),
            (normalize_nfkc(text) != text).alias("folded"),
            text,
        )
        .where("zero_width > 0 OR folded")
        .withColumn("normalised", drop_zero_width(normalize_nfkc(text)))
    )
    group_cols = ["sample_id", "sender_id", "zero_width", "folded"]
    text_variants = evasion_candidates.selectExpr(
        *group_cols, "posexplode(array(normalised, text)) AS (form, text)"
    )
    return (
        redact(text_variants, normalised=False)
        .groupBy(*group_cols)
        .agg(
            F.expr("max(if(form = 0, total, 0)) AS hits_normalised"),
            F.expr("max(if(form = 1, total, 0)) AS hits_plain"),
        )
        .withColumn("evaded", F.expr("hits_normalised > hits_plain"))
    )


def redaction_residue(masked: DataFrame) -> DataFrame:
    """Report possible missed redactions in masked samples, with their kind, match count and first offset."""
    text = F.col("redacted")

    def summarise_matches(kind: str, pattern: str) -> Column:
        hits = F.regexp_count(text, F.lit(pattern))
        text_before_match = F.regexp_replace(text, f"(?s){pattern}.*+", "")
        return F.when(
            text.rlike(pattern),
            F.struct(
                F.lit(kind).alias("kind"),
                hits.alias("hits"),
                F.length(text_before_match).alias("first_offset"),
            ),
        )

    match_summaries = F.array(
        *(
            summarise_matches(kind, pattern)
            for kind, pattern in _RESIDUE_PATTERNS.items()
        )
    )
    return (
        masked.select("sample_id", F.inline(match_summaries))
        .where("hits > 0")
        .distinct()
    )
