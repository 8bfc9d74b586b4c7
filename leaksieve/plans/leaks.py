"""Jobs that report leaks by type, source, time and sender. None returns a sensitive value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leaksieve.operators import credentials, leaks
from leaksieve.operators.redaction import DEFAULT_SALT, mask_samples, redact
from leaksieve.sources.tables import Tables

SCANNED_TABLES = ("pages", "customer", "events", "golden_set", "ad_campaigns")


def leak_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a corpus's findings by language, source and label.

    Also reports the number of documents with a finding, and their share of all documents for that
    language and source.
    """
    return leaks.aggregate_leak_totals(
        redact(Tables(spark, data_dir).read_spread("documents"))
    )


def scan_table_columns(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = SCANNED_TABLES
) -> DataFrame:
    """Scan entire tables for columns that contain sensitive data.

    Returns one row per string column with counts of non-null values, values with a finding and total
    findings, plus the most frequent label.
    """
    source_tables = Tables(spark, data_dir)
    return leaks.scan_columns(
        {name: source_tables.read_spread(name) for name in tables}
    )


def token_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exposed tokens by issuer, so that keys can be rotated one issuer at a time.

    For each token prefix, counts matches, distinct tokens, samples and senders, and reports when it
    was first and last seen.
    """
    return credentials.count_tokens_by_issuer(Tables(spark, data_dir).samples())


def reused_secrets(
    spark: SparkSession, data_dir: str, *, salt: str = DEFAULT_SALT
) -> DataFrame:
    """List the credentials that appear in more than one sample.

    A credential is a key, secret, JWT or token, identified by its fingerprint. Each row reports its
    samples, senders and channels, when it was first and last seen, and the earliest sample.
    """
    exposures = credentials.find_exposures(Tables(spark, data_dir).samples(), salt)
    return credentials.find_reused_secrets(exposures)


def credential_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of senders that share credentials and would be affected by the same incident.

    Two senders are linked if both exposed the same credential, and each connected component is a
    group. Returns each sender that exposed a credential with its group, identified by the lowest
    sender id, and the group's sender and credential counts.
    """
    return credentials.find_sharing_groups(
        credentials.find_exposures(Tables(spark, data_dir).samples())
    )


def top_leaking_senders(
    spark: SparkSession, data_dir: str, *, keep: int = 10
) -> DataFrame:
    """Return the top ``keep`` senders by finding count in each channel.

    Ties go to the lower sender id. Samples without a sender are excluded; null channels form one group.
    """
    return leaks.top_leaking_senders(
        mask_samples(Tables(spark, data_dir).samples()), keep
    )


def daily_leak_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings per label and day, and flag spikes.

    A day is a spike if its count exceeds twice the mean of the previous seven days, unless that mean is
    zero. Days without findings count as zero and are omitted from the output.
    """
    return leaks.compute_daily_trend(mask_samples(Tables(spark, data_dir).samples()))


def leak_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of labels that co-occur in samples, since combinations can identify people.

    ``lift`` is the ratio of a pair's observed frequency to that expected by chance across all samples.
    """
    return leaks.compute_label_cooccurrence(
        mask_samples(Tables(spark, data_dir).samples())
    )


def approx_distinct_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct exposed values per label.

    For each label and week (starting on Monday), reports the exact finding count and the approximate
    weekly and cumulative distinct counts.
    """
    findings = credentials.extract_findings(
        Tables(spark, data_dir).samples(), "sent_at"
    )
    return credentials.estimate_distinct_values_by_week(findings)


def approx_frequent_leaks(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.005,
    salt: str = DEFAULT_SALT,
) -> DataFrame:
    """Find heavy hitters: values that each account for a significant share of all findings.

    Every fingerprint with at least ``share`` of the findings is returned with its estimated count.
    Fingerprints below half that share are never returned.
    """
    findings = credentials.extract_findings(
        Tables(spark, data_dir).samples(), salt=salt
    )
    return credentials.find_frequent_values(findings, share)
