"""Input table schemas and readers."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leaksieve.sources import filesystem
from leaksieve.taxonomy import Taxonomy

# Timestamps stored without a time zone are read as UTC.
SCHEMAS = {
    "text_samples": (
        "sample_id bigint, batch_id bigint, line_no bigint, sender_id bigint, channel string,"
        " sent_at timestamp, text string"
    ),
    "model_calls": (
        "call_id bigint, sample_id bigint, attempt int, called_at timestamp, model string,"
        " http_status int, response string, total_tokens int"
    ),
    "review_decisions": (
        "decision_id bigint, sample_id bigint, decided_at timestamp, sensitivity string,"
        " category string"
    ),
    "taxonomy": "ord bigint, kind string, term string, description string, risk_lo int, risk_hi int",
    "golden_set": (
        "line_no bigint, golden_id string, text string, sensitivity string, category string"
    ),
    "recorded_responses": "line_no bigint, model string, golden_id string, response string",
    "documents": "doc_id bigint, text string, lang string, source string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "ad_customers": "customer_id bigint, first_name string, last_name string",
    "ad_campaigns": "campaign_id bigint, customer_id bigint, campaign_name string",
    "ad_events": "dt string, campaign_id bigint, status string",
    "show_pages": "fetch_id bigint, feed_id bigint, page_no int, fetched_at timestamp, body string",
    "feed_replies": "reply_id bigint, feed_id bigint, page_no int, try_no int, http_status int, body string",
    "boards": "board_id bigint, cells array<array<int>>",
    "grid_cells": "grid_id bigint, r int, c int, v int",
}

FILES_PER_INCREMENT = 1_000

_FEW_ROW_GROUPS = 16


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path``, applying the declared schema of table ``name`` if there is one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_increment: int = FILES_PER_INCREMENT,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_increment).parquet(folder)


def spread(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Repartition ``df`` across all cores if it has few Parquet row groups.

    A row group is read by one task, so a table with far fewer row groups than cores would leave most
    cores idle. Tables with more than 16 row groups are never shuffled for this, whatever the cluster size.

    Set ``rows_per_task`` when rows are so expensive that even one row group makes a long task. This
    triggers a count, and a larger table is split into partitions of at most roughly that many rows.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if rows_per_task and (num_tasks := math.ceil(df.count() / rows_per_task)) > 1:
        return df.repartition(max(num_tasks, num_cores))
    return (
        df.repartition(num_cores)
        if filesystem.count_row_groups(df, min(num_cores // 2, _FEW_ROW_GROUPS))
        else df
    )


@dataclass(frozen=True)
class Tables:
    """An input folder with one Parquet file or folder, ``<name>.parquet``, per table."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", name)

    def stream(self, name: str) -> DataFrame:
        return read_stream(self.spark, f"{self.folder}/{name}.parquet", name)

    def read_spread(self, name: str) -> DataFrame:
        """Read table ``name`` and repartition it with ``spread`` for compute-heavy processing."""
        return spread(self.read(name))

    def samples(self) -> DataFrame:
        """Read the text samples, repartitioned as needed for the detectors."""
        return self.read_spread("text_samples")

    def taxonomy(self) -> Taxonomy:
        return Taxonomy.from_table(self.read("taxonomy"))
