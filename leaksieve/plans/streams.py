"""Streaming jobs for tables stored as directories that continuously receive new Parquet files.

Each job processes the available data and returns the stored result; rerun it with the same ``out_dir``
to resume. If ``every`` is set to a trigger interval, such as '1 minute', the job runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaksieve.operators.campaigns import FAILURE_THRESHOLD
from leaksieve.operators.labelling import REVIEW_THRESHOLD
from leaksieve.operators.redaction import DEFAULT_SALT
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import Tables
from leaksieve.streaming.campaigns import FailingCustomers, FailureWindows
from leaksieve.streaming.labels import LiveLabels
from leaksieve.streaming.leaks import (
    LeakBursts,
    LeakWindows,
    NewSecrets,
    RedactedSamples,
)
from leaksieve.streaming.shows import GenreLeaders


def stream_redact_samples(
    spark: SparkSession, data_dir: str, out_dir: str, *, every: str | None = None
) -> DataFrame:
    """Redact and deduplicate incoming samples and append them to a table."""
    samples = Tables(spark, data_dir).stream("text_samples")
    return RedactedSamples(samples, Output(spark, out_dir)).run(every)


def stream_classify_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    every: str | None = None,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Maintain a label table as samples and model responses arrive in any order."""
    tables = Tables(spark, data_dir)
    samples = tables.stream("text_samples")
    calls = tables.stream("model_calls")
    return LiveLabels(
        samples, calls, tables.taxonomy(), Output(spark, out_dir), threshold
    ).run(every)


def stream_leak_windows(
    spark: SparkSession, data_dir: str, out_dir: str, *, every: str | None = None
) -> DataFrame:
    """Count findings per channel and label in one-day windows that slide every six hours."""
    samples = Tables(spark, data_dir).stream("text_samples")
    return LeakWindows(samples, Output(spark, out_dir)).run(every)


def stream_leak_bursts(
    spark: SparkSession, data_dir: str, out_dir: str, *, every: str | None = None
) -> DataFrame:
    """Track per-sender sessions of three or more leaking samples, with gaps of at most 30 minutes."""
    samples = Tables(spark, data_dir).stream("text_samples")
    return LeakBursts(samples, Output(spark, out_dir)).run(every)


def stream_new_secrets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    every: str | None = None,
    salt: str = DEFAULT_SALT,
) -> DataFrame:
    """Alert once per credential and record its earliest sample, even if that sample arrives late."""
    samples = Tables(spark, data_dir).stream("text_samples")
    return NewSecrets(samples, Output(spark, out_dir), salt).run(every)


def stream_failing_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    every: str | None = None,
    threshold: int = FAILURE_THRESHOLD,
) -> DataFrame:
    """Maintain running failure counts and return the customers above the threshold."""
    return FailingCustomers(
        *_read_ad_inputs(spark, data_dir), Output(spark, out_dir), threshold
    ).run(every)


def stream_failure_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    every: str | None = None,
    threshold: int = FAILURE_THRESHOLD,
) -> DataFrame:
    """Count events per customer and day, and return the days above the failure threshold."""
    return FailureWindows(
        *_read_ad_inputs(spark, data_dir), Output(spark, out_dir), threshold
    ).run(every)


def stream_best_per_genre(
    spark: SparkSession, data_dir: str, out_dir: str, *, every: str | None = None
) -> DataFrame:
    """Track the top-rated show per feed and genre; a newer fetch replaces the entire page."""
    fetches = Tables(spark, data_dir).stream("show_pages")
    return GenreLeaders(fetches, Output(spark, out_dir)).run(every)


def _read_ad_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return (
        tables.stream("ad_events"),
        tables.read("ad_campaigns"),
        tables.read("ad_customers"),
    )
