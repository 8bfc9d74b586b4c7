"""Jobs that report failed advertising events. An event is a failure if its status is exactly 'failure'."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaksieve.operators import campaigns
from leaksieve.operators.campaigns import FAILURE_THRESHOLD
from leaksieve.session import checkpoint_frame
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import Tables
from leaksieve.stores.campaign_days import CampaignDayStore


def failing_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: int = FAILURE_THRESHOLD,
    lenient: bool = False,
) -> DataFrame:
    """Publish the customers whose campaign failures exceed the threshold, highest count first.

    The report contains only the full name and failure count, for counts above ``threshold``. Events that
    match no known customer are excluded. With ``lenient``, status comparison and name sorting are
    case- and accent-insensitive.
    """
    report = campaigns.failing_customers(
        *_read_ad_tables(spark, data_dir), threshold, lenient
    )
    return Output(spark, out_dir).publish("failing_customers", report)


def campaign_failure_rates(
    spark: SparkSession, data_dir: str, *, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Break down the customer failure report by campaign.

    Every campaign of a reported customer is listed with its event count, failure count, failure rate and
    share of the customer's failures.
    """
    return campaigns.campaign_failure_rates(
        *_read_ad_tables(spark, data_dir), threshold
    )


def failing_customers_rolling(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = FAILURE_THRESHOLD,
    days: int = 7,
) -> DataFrame:
    """Run the failure report over a sliding window of days.

    Returns one row per customer and date with more than ``threshold`` failures in the trailing ``days``
    days, even if that date has no events. Undated events are excluded.
    """
    return campaigns.rolling_failures(
        *_read_ad_tables(spark, data_dir), threshold, days
    )


def failure_streaks(
    spark: SparkSession, data_dir: str, *, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Detect campaign outages.

    An outage is a run of more than ``threshold`` dated failures with no success in between. Each row
    has the outage's start, end and length, and the time of the next success.
    """
    return campaigns.failure_streaks(
        Tables(spark, data_dir).read("ad_events"), threshold
    )


def ad_event_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile ad events with the failure report to show which ones it excludes.

    All events are counted by whether they match a known customer and by how their status is spelt.
    Unmatched events are also quarantined with the reason.
    """
    events, all_campaigns, customers = _read_ad_tables(spark, data_dir)
    event_counts = checkpoint_frame(
        campaigns.count_events_by_link_status(events, all_campaigns, customers)
    )
    published = Output(spark, out_dir).publish_together(
        reconciliation=campaigns.reconciliation(event_counts),
        unlinked_events=campaigns.unlinked_events(events, event_counts),
    )
    return published["reconciliation"]


def upsert_campaign_days(
    spark: SparkSession, data_dir: str, out_dir: str, *, load_id: str
) -> DataFrame:
    """Merge a batch of events into the stored daily counts per campaign.

    Events without a valid timestamp are counted under a null day. The upsert is idempotent: a ``load_id``
    that has already been merged is skipped.
    """
    store = CampaignDayStore(Output(spark, out_dir))
    store.add_load(Tables(spark, data_dir).read("ad_events"), load_id)
    return store.read()


def _read_ad_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return (
        tables.read("ad_events"),
        tables.read("ad_campaigns"),
        tables.read("ad_customers"),
    )
