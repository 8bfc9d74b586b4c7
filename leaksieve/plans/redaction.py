"""Jobs that publish redacted text and audit the detectors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leaksieve.operators import credentials, detector_audits, redaction
from leaksieve.operators.copies import once_per_sample
from leaksieve.operators.redaction import with_redactions
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import Tables

log = logging.getLogger(__name__)

_REDACTION_COLUMNS = ("redacted", "redactions", "total")


def redact_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish redacted, deduplicated samples that are safe to share.

    Returns one row per non-blank sample with its trimmed and redacted text, replacement counts per label
    as JSON, and the total count. Placeholders already present in the input are not counted.
    """
    masked = redaction.mask_samples(Tables(spark, data_dir).samples())
    deduplicated = once_per_sample(
        with_redactions(masked).select("sample_id", *_REDACTION_COLUMNS)
    )
    return _publish_masked(deduplicated, Output(spark, out_dir), "redacted_samples")


def redact_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a document corpus with sensitive values redacted.

    Returns one row per document. Each is redacted as a whole, without trimming, so multiline key blocks
    are detected. Null text remains null.
    """
    masked = with_redactions(
        redaction.redact(Tables(spark, data_dir).read_spread("documents"))
    )
    corpus = masked.select("doc_id", "lang", "source", *_REDACTION_COLUMNS)
    return _publish_masked(corpus, Output(spark, out_dir), "redacted_documents")


def redact_conversations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish chat logs with sensitive values redacted.

    Returns one row per turn, with the same three redaction columns as ``redact_documents``.
    """
    masked = with_redactions(
        redaction.redact(Tables(spark, data_dir).read_spread("conversations"))
    )
    turns = masked.select("conv_id", "turn", "role", *_REDACTION_COLUMNS)
    return _publish_masked(turns, Output(spark, out_dir), "redacted_conversations")


def sample_findings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    salt: str = redaction.DEFAULT_SALT,
) -> DataFrame:
    """Publish an audit trail of all redactions, excluding the raw values.

    Returns one row per replacement with the detector step, the match index within that step, the
    value's length, and a salted SHA-256 hash for matching identical values.
    """
    findings = credentials.extract_findings(
        Tables(spark, data_dir).samples(), salt=salt
    )
    return Output(spark, out_dir).publish("findings", findings)


def finding_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets of redacted spans, for highlighting in a review tool.

    Offsets are zero-based, end-exclusive code point positions in the trimmed, normalised sample. For
    nested matches only the outer one is returned, so spans never overlap.
    """
    return redaction.spans(
        redaction.filter_non_blank_samples(Tables(spark, data_dir).samples()),
        "sample_id",
    )


def detector_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each detector's matches are consumed by earlier detectors.

    Returns one row for each of the fifteen steps with its match and matching-sample counts, both when
    run in isolation on unredacted text and when run as part of the chain.
    """
    return detector_audits.detector_hits(Tables(spark, data_dir).samples())


def document_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each detector independently on the unredacted documents.

    Returns one row per document and matching step. Unlike in redaction, the same value can be reported
    by multiple steps.
    """
    documents = Tables(spark, data_dir).read_spread("documents")
    return redaction.run_detectors(documents.select("doc_id", "text"))


def card_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the card checksum of every sequence of 13 to 19 digits in the samples.

    Each row has the digit count, whether the sequence contains spaces or hyphens, and whether it passes
    the Luhn check. The digits are not returned.
    """
    return detector_audits.card_candidates(Tables(spark, data_dir).samples())


def evasion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect attempts to evade the detectors through character obfuscation.

    Returns the samples changed by normalisation, with their findings before and after it. ``evaded``
    flags samples where normalisation revealed additional findings.
    """
    return detector_audits.evasion_report(Tables(spark, data_dir).samples())


def redaction_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan redacted samples for patterns that suggest a missed sensitive value.

    The patterns are seven or more consecutive digits, an '@' between alphanumerics, '%40', and a key
    header. Returns the occurrence count and first position per sample and pattern.
    """
    masked = redaction.mask_samples(Tables(spark, data_dir).samples())
    return detector_audits.redaction_residue(masked)


def _publish_masked(masked: DataFrame, output: Output, name: str) -> DataFrame:
    """Publish ``masked`` and log count and length metrics observed during the write."""
    if not log.isEnabledFor(logging.INFO):
        return output.publish(name, masked)
    observation = Observation()
    observed = masked.observe(
        observation,
        F.expr("count(*) AS texts"),
        F.expr("sum(total) AS replacements"),
        F.expr("sum(length(redacted)) AS characters"),
    )
    published = output.publish(name, observed)
    log.info("published %s: %s", name, {} if published.isEmpty() else observation.get)
    return published
