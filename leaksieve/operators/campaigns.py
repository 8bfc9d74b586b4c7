"""Failure reports over advertising events, their campaigns and the customers who own them.

Events are always pre-aggregated by campaign before a join, and campaigns by customer, so neither a
high-volume campaign nor a large customer becomes a hot join key.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaksieve.functions.times import DAY, parse_utc, utc_day, utc_midnight
from leaksieve.operators.columns import evaluate_once
from leaksieve.operators.ordering import number_rows, aggregate_between_markers
from leaksieve.operators.skew import (
    build_hot_key_condition,
    salted_join,
    broadcast_or_salted_join,
)
from leaksieve.session import checkpoint_frame

FAILURE_THRESHOLD = 3

_SKEW_THRESHOLD_EVENTS = 1_000_000
_IS_FAILURE = "status = 'failure'"
_LENIENT_COLLATION = "UNICODE_CI_AI"


def with_event_time(events: DataFrame) -> DataFrame:
    """Add the ``event_at`` timestamp parsed from ``dt``, or null if ``dt`` is invalid."""
    return evaluate_once(events, events.columns, event_at=parse_utc(F.col("dt")))


def count_failures_by_customer(
    events: DataFrame, campaigns: DataFrame, lenient: bool = False
) -> DataFrame:
    """Return ``customer_id, failures`` for each campaign owner with at least one failure."""
    failures = events.where(_apply_collation(F.col("status"), lenient) == "failure")
    campaign_counts = failures.groupBy("campaign_id").agg(
        F.count("*").alias("failures")
    )
    return add_up_failures(
        campaign_counts.join(_get_campaign_owners(campaigns), "campaign_id")
    )


def add_up_failures(partial: DataFrame) -> DataFrame:
    """Sum partial ``failures`` counts by ``customer_id``, for example across multiple loads."""
    return partial.groupBy("customer_id").agg(F.sum("failures").alias("failures"))


def get_customers_over_threshold(
    failure_counts: DataFrame, customers: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Filter ``count_failures_by_customer`` output to known customers above ``threshold``, adding full names."""
    return (
        failure_counts.where(F.col("failures") > threshold)
        .join(customers, "customer_id")
        .selectExpr(
            "customer_id", "concat(first_name, ' ', last_name) AS customer", "failures"
        )
    )


def failing_customers(
    events: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
    threshold: int = FAILURE_THRESHOLD,
    lenient: bool = False,
) -> DataFrame:
    """Return the name and failure count of customers above ``threshold``, ranked by descending count.

    With ``lenient``, status comparison and name sorting are case- and accent-insensitive.
    """
    over_threshold = get_customers_over_threshold(
        count_failures_by_customer(events, campaigns, lenient), customers, threshold
    )
    sort_cols = [
        F.desc("failures"),
        _apply_collation(F.col("customer"), lenient),
        "customer",
        "customer_id",
    ]
    return number_rows(over_threshold, sort_cols).select("pos", "customer", "failures")


def campaign_failure_rates(
    events: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
    threshold: int = FAILURE_THRESHOLD,
) -> DataFrame:
    """For customers above ``threshold``, compute each campaign's failure rate and share of their failures."""
    event_counts = events.groupBy("campaign_id").agg(*_event_count_aggs())
    campaign_counts = checkpoint_frame(
        _filter_owned_campaigns(campaigns)
        .join(event_counts, "campaign_id", "left")
        .fillna(0, ["n_events", "failures"])
    )
    over_threshold = get_customers_over_threshold(
        add_up_failures(campaign_counts), customers, threshold
    )
    customer_totals = over_threshold.selectExpr(
        "customer_id", "failures AS of_customer"
    )
    return salted_join(
        campaign_counts, customer_totals, ["customer_id"], ["campaign_id"]
    ).selectExpr(
        "campaign_id",
        "customer_id",
        "campaign_name",
        "n_events",
        "failures",
        "try_divide(failures, n_events) AS failure_rate",
        "failures / of_customer AS customer_share",
    )


def count_events_by_link_status(
    events: DataFrame, campaigns: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count events by campaign ID and ``status_class``; ``link`` shows whether the ID resolves to a customer."""
    normalised_status = f"translate(trim(status), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    status_class = f"""
        CASE WHEN {_IS_FAILURE} THEN 'failure' WHEN status = 'success' THEN 'other'
             WHEN {normalised_status} = 'failure' THEN 'failure_variant'
             WHEN coalesce(status, '') = '' THEN 'missing' ELSE 'other' END AS status_class
    """
    link_status = """
        CASE WHEN campaign_id IS NULL THEN 'no_campaign'
             WHEN is_campaign IS NULL THEN 'unknown_campaign'
             WHEN customer_id IS NULL THEN 'no_customer'
             WHEN is_customer IS NULL THEN 'unknown_customer' ELSE 'linked' END AS link
    """
    owners = salted_join(
        campaigns.selectExpr("campaign_id", "customer_id", "true AS is_campaign"),
        customers.selectExpr("customer_id", "true AS is_customer"),
        on=["customer_id"],
        spread_by=["campaign_id"],
        how="left",
    )
    return (
        events.groupBy("campaign_id", F.expr(status_class))
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(parse_utc(F.col("dt")).isNull()).alias("bad_dt"),
        )
        .join(owners, "campaign_id", "left")
        .selectExpr("campaign_id", link_status, "status_class", "n_events", "bad_dt")
    )


def reconciliation(link_counts: DataFrame) -> DataFrame:
    """Roll up ``count_events_by_link_status`` output by link status and status class, covering all events."""
    return link_counts.groupBy("link", "status_class").agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr("count(campaign_id) AS campaigns"),
        F.expr("sum(bad_dt) AS bad_dt"),
    )


def unlinked_events(events: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return events that match no known customer, with the ``reason`` from ``count_events_by_link_status``."""
    # Wrap the campaign ID in a struct to make the join null-safe.
    join_key = "struct(campaign_id) AS key"
    unmatched_keys = (
        link_counts.where("link != 'linked'")
        .selectExpr(join_key, "link AS reason")
        .distinct()
    )
    return broadcast_or_salted_join(
        events.selectExpr("*", join_key), unmatched_keys, ["key"], ["dt", "status"]
    ).drop("key")


def failure_streaks(events: DataFrame, threshold: int = FAILURE_THRESHOLD) -> DataFrame:
    """Find streaks of more than ``threshold`` failures in a campaign with no success in between.

    Successes sort before failures within the same second. A low-volume campaign is shuffled once and
    processed as a single group. A hot campaign is pre-aggregated to one row per second and partitioned
    by day, so its windows stay small at any volume. ``events`` is scanned up to three times, so pass
    a materialized table.
    """
    relevant_events = events.where(
        "campaign_id IS NOT NULL AND status IN ('failure', 'success')"
    )
    is_hot_key = build_hot_key_condition(
        relevant_events, "campaign_id", _SKEW_THRESHOLD_EVENTS
    )
    weighted_events = (
        with_event_time(relevant_events)
        .where("event_at IS NOT NULL")
        .selectExpr(
            "campaign_id",
            "unix_seconds(event_at) AS at",
            "status = 'success' AS is_marker",
            f"bigint({_IS_FAILURE}) AS weight",
        )
    )
    per_second_counts = (
        weighted_events.where(is_hot_key)
        .groupBy("campaign_id", "at")
        .agg(F.expr("bool_or(is_marker) AS is_marker"), F.expr("sum(weight) AS weight"))
    )
    combined = weighted_events.where(~is_hot_key).unionByName(per_second_counts)
    streaks = aggregate_between_markers(
        combined,
        "campaign_id",
        DAY,
        keep_empty=False,
        heavier_than=threshold,
        is_large=is_hot_key,
    )
    return streaks.selectExpr(
        "campaign_id",
        "timestamp_seconds(first_at) AS started_at",
        "timestamp_seconds(last_at) AS ended_at",
        "weight AS failures",
        "timestamp_seconds(closed_by) AS recovered_at",
    )


def rolling_failures(
    events: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
    threshold: int = FAILURE_THRESHOLD,
    window_days: int = 7,
) -> DataFrame:
    """Find each customer's rolling windows of ``window_days`` days with more than ``threshold`` failures."""
    window_ends = f"explode(sequence(event_day, date_add(event_day, {window_days - 1}))) AS window_end"
    return (
        campaign_days(events.where(_IS_FAILURE))
        .join(_get_campaign_owners(campaigns), "campaign_id")
        .selectExpr("customer_id", "campaign_id", "failures", window_ends)
        .groupBy("customer_id", "window_end")
        .agg(
            F.sum("failures").alias("failures"),
            F.count_distinct("campaign_id").alias("campaigns"),
        )
        .where(F.col("failures") > threshold)
        .join(customers.select("customer_id"), "customer_id")
    )


def campaign_days(events: DataFrame) -> DataFrame:
    """Aggregate events, failures and last failure time per campaign and day (null for undated events)."""
    return (
        events.where("campaign_id IS NOT NULL")
        .withColumn("event_at", parse_utc(F.col("dt")))
        .groupBy("campaign_id", utc_day(F.col("event_at")).alias("event_day"))
        .agg(
            *_event_count_aggs(),
            F.expr(f"max(if({_IS_FAILURE}, event_at, NULL)) AS last_failure_at"),
        )
    )


def add_up_campaign_days(partial: DataFrame) -> DataFrame:
    """Merge partial ``campaign_days`` aggregates from multiple loads."""
    return partial.groupBy("campaign_id", "event_day").agg(
        *_event_sum_aggs(), F.max("last_failure_at").alias("last_failure_at")
    )


def customer_days(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count dated events and failures per campaign owner and UTC day, starting at ``window_start``."""
    day_start = utc_midnight(parse_utc(F.col("dt")))
    campaign_counts = events.groupBy(
        "campaign_id", day_start.alias("window_start")
    ).agg(*_event_count_aggs())
    counts_with_owner = campaign_counts.join(
        _get_campaign_owners(campaigns), "campaign_id"
    ).where("window_start IS NOT NULL")
    return add_up_customer_days(counts_with_owner)


def add_up_customer_days(partial: DataFrame) -> DataFrame:
    """Merge partial ``customer_days`` aggregates from multiple loads."""
    return partial.groupBy("customer_id", "window_start").agg(*_event_sum_aggs())


def _filter_owned_campaigns(campaigns: DataFrame) -> DataFrame:
    return campaigns.where("customer_id IS NOT NULL")


def _get_campaign_owners(campaigns: DataFrame) -> DataFrame:
    return _filter_owned_campaigns(campaigns).select("campaign_id", "customer_id")


def _apply_collation(text: Column, lenient: bool) -> Column:
    return F.collate(text, _LENIENT_COLLATION) if lenient else text


def _event_count_aggs() -> list[Column]:
    return [
        F.expr("count(*) AS n_events"),
        F.expr(f"count_if({_IS_FAILURE}) AS failures"),
    ]


def _event_sum_aggs() -> list[Column]:
    return [F.expr("sum(n_events) AS n_events"), F.expr("sum(failures) AS failures")]
