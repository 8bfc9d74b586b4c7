"""Tests for the streaming jobs. All samples, credentials and pages in this file are synthetic."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leaksieve.cli import discover_jobs
from leaksieve.operators.copies import once_per_sample
from leaksieve.plans import streams
from leaksieve.sources.merged_table import MergedTable, appending
from leaksieve.sources.tables import Tables
from leaksieve.streaming import leaks as leak_streams
from leaksieve.streaming.leaks import NewSecrets
from tests import made_up
from tests.brute_force import campaigns, labels, leaks, shows
from tests.comparing import assert_same_rows, read_stored_text
from tests.made_up import START_TIME, answer, call, sample

pytestmark = pytest.mark.usefixtures("eager_combining")

STREAM_JOBS = [name for name in discover_jobs() if name.startswith("stream_")]
STREAMING_TABLES = ("text_samples", "model_calls", "ad_events", "show_pages")


@pytest.fixture
def land(tmp_path):
    """Return a function that appends a Parquet file to each given table and returns the input directory."""

    def append_files(**tables):
        for table, rows in tables.items():
            (table_dir := tmp_path / "in" / f"{table}.parquet").mkdir(
                parents=True, exist_ok=True
            )
            made_up.write_parquet(
                table_dir / f"{uuid.uuid4().hex}.parquet", table, rows
            )
        return str(tmp_path / "in")

    return append_files


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_brute_force_across_restarts(
    spark, odd, land, output, monkeypatch, name
):
    """Process the input in three random batches, failing the second run just after it has written data."""
    tables = made_up.generate_edge_case_tables()
    original_merge = MergedTable.merge
    input_dir = land(
        **{
            table: tables[table]
            for table in ("taxonomy", "ad_campaigns", "ad_customers")
        }
    )

    def run_batch(batch_index):
        land(**{table: tables[table][batch_index::3] for table in STREAMING_TABLES})
        return discover_jobs()[name](spark, input_dir, output.folder)

    def merge_then_fail(*args):
        original_merge(*args)
        raise OSError("stopped by the test")

    def fail_in_last_partition(samples_df):
        total = F.when(
            F.spark_partition_id() == 3, F.raise_error("stopped by the test")
        ).otherwise(F.col("total"))
        return once_per_sample(samples_df).withColumn("total", total)

    run_batch(0)
    with monkeypatch.context() as patch:
        patch.setattr(MergedTable, "merge", merge_then_fail)
        if name == "stream_redact_samples":
            patch.setattr(leak_streams, "once_per_sample", fail_in_last_partition)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_batch(1)
    (brute_force,) = (
        getattr(m, name) for m in (leaks, labels, campaigns, shows) if hasattr(m, name)
    )
    expected = list(brute_force(odd))
    assert expected
    assert_same_rows(run_batch(2), expected)

    def read_table(table, schema):
        return MergedTable(output, table, schema, appending).read()

    if name == "stream_new_secrets":
        assert_same_rows(
            read_table("secret_alerts", "fingerprint string"),
            [row[1:2] for row in expected],
        )
    if name == "stream_failure_windows":
        undated_rows = [(event.dt,) for event in campaigns.events(odd) if not event.at]
        assert_same_rows(read_table("undated_events", "dt string"), undated_rows)
    if name == "stream_failing_customers":
        report_df = read_table(
            "live_failing_customers",
            "customer_id bigint, customer string, failures bigint",
        )
        assert_same_rows(
            report_df.groupBy("customer_id", "customer").max("failures"), expected
        )


def test_incremental_run_writes_only_affected_customers(spark, land, output):
    land(
        ad_customers=[(1, "A", "A"), (2, "B", "B")],
        ad_campaigns=[(1, 1, None), (2, 2, None)],
    )
    for failed_campaigns in ([1], [1, 2] * 4, [2]):
        input_dir = land(
            ad_events=[
                (None, campaign_id, "failure") for campaign_id in failed_campaigns
            ]
        )
        report_df = streams.stream_failing_customers(spark, input_dir, output.folder)
    assert sorted(report_df.collect()) == [(1, "A A", 5), (2, "B B", 5)]
    assert spark.read.parquet(output.current("live_failing_customers")).collect() == [
        (2, "B B", 5)
    ]


def test_existing_table_without_checkpoint_raises(spark, land, output):
    output.write("leak_bursts", spark.range(1))
    with pytest.raises(RuntimeError, match="is gone"):
        streams.stream_leak_bursts(spark, land(text_samples=[]), output.folder)


def test_late_sample_merges_two_bursts(spark, land, output):
    def ingest_and_get_burst_sizes(*minutes):
        input_dir = land(text_samples=[sample(m, "192.0.2.1", m) for m in minutes])
        return [
            row.samples
            for row in streams.stream_leak_bursts(
                spark, input_dir, output.folder
            ).collect()
        ]

    assert ingest_and_get_burst_sizes(1, 2, 3, 63, 64, 65, 96) == [3, 3]
    assert ingest_and_get_burst_sizes(33, 2) == [7]


def test_late_sample_updates_first_occurrence_without_duplicate_alert(
    spark, land, output
):
    for rows in (
        [sample(1, "pwd=madeup", 60)],
        [sample(2, "pwd=madeup", 0), sample(3, "pwd=other")],
    ):
        job = NewSecrets(
            Tables(spark, land(text_samples=rows)).stream("text_samples"), output
        )
        job.run()
    assert sorted(row.sample_id for row in job.read().collect()) == [2, 3]
    assert sorted(row.sample_id for row in job.alerts().collect()) == [1, 3]


def test_refetched_page_can_replace_top_show_in_genre(spark, land, output):
    def ingest_and_get_top_shows(fetch_id, *records):
        page_data = [
            dict(zip(("name", "genre", "imdb_rating"), record)) for record in records
        ]
        input_dir = land(
            show_pages=[(fetch_id, 1, 1, START_TIME, json.dumps({"data": page_data}))]
        )
        top_shows_df = streams.stream_best_per_genre(spark, input_dir, output.folder)
        return sorted(row[1:3] for row in top_shows_df.collect())

    assert ingest_and_get_top_shows(2, ("A", "Drama, War", 9), ("B", "Drama", 5)) == [
        ("drama", "A"),
        ("war", "A"),
    ]
    assert ingest_and_get_top_shows(3, ("B", "Drama", 5)) == [("drama", "B")]
    assert ingest_and_get_top_shows(1, ("C", "Drama", 10)) == [("drama", "B")]
    assert ingest_and_get_top_shows(4) == []


@pytest.mark.parametrize(
    "name", ["stream_classify_samples", "stream_new_secrets", "stream_redact_samples"]
)
def test_state_and_sinks_contain_no_plaintext_secrets(spark, land, output, name):
    secret = "QzXwJkVb"
    input_dir = land(
        text_samples=[sample(1, f"pwd={secret}")],
        model_calls=[call(1, 1, answer(rationale=f"It says {secret}."))],
        taxonomy=made_up.generate_edge_case_tables()["taxonomy"],
    )
    assert discover_jobs()[name](spark, input_dir, output.folder).count() == 1
    assert secret not in read_stored_text(output.folder)
    assert any(
        Path(output.folder).rglob("*.changelog")
    ), "the state should be in RocksDB"
