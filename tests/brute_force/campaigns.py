"""Reference implementations of the failure reports over advertising events."""

import re
from collections import Counter
from datetime import datetime, time, timedelta
from functools import cache

from tests.brute_force.folder import count_distinct, with_fields, group_by


def parse_event_time(text):
    if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or "", re.ASCII):
        try:
            return datetime(*map(int, re.split("[- :]", text)))
        except ValueError:
            return None
    return None


@cache
def events(data):
    customer_by_campaign = {
        c.campaign_id: c.customer_id for c in data.rows("ad_campaigns")
    }
    customer_ids = {c.customer_id for c in data.rows("ad_customers")}

    def get_link_status(campaign_id):
        if campaign_id not in customer_by_campaign:
            return "no_campaign" if campaign_id is None else "unknown_campaign"
        if customer_by_campaign[campaign_id] not in customer_ids:
            return (
                "no_customer"
                if customer_by_campaign[campaign_id] is None
                else "unknown_customer"
            )
        return "linked"

    return [
        with_fields(
            e,
            at=parse_event_time(e.dt),
            failed=e.status == "failure",
            link=get_link_status(e.campaign_id),
            customer_id=customer_by_campaign.get(e.campaign_id),
        )
        for e in data.rows("ad_events")
    ]


def linked(data):
    return [e for e in events(data) if e.link == "linked"]


def stream_failing_customers(data):
    failures = Counter(e.customer_id for e in linked(data) if e.failed)
    for c in data.rows("ad_customers"):
        if failures[c.customer_id] > 3:
            name = (
                None
                if None in (c.first_name, c.last_name)
                else f"{c.first_name} {c.last_name}"
            )
            yield c.customer_id, name, failures[c.customer_id]


def failing_customers(data):
    rows = sorted(
        stream_failing_customers(data), key=lambda row: (-row[2], row[1] or "")
    )
    return [(pos, name, failures) for pos, (_, name, failures) in enumerate(rows, 1)]


def campaign_failure_rates(data):
    failures_by_customer = {
        customer_id: failures
        for customer_id, _, failures in stream_failing_customers(data)
    }
    events_by_campaign = group_by(events(data), lambda e: e.campaign_id)
    for c in data.rows("ad_campaigns"):
        if c.customer_id in failures_by_customer:
            group = events_by_campaign[c.campaign_id]
            failures = sum(e.failed for e in group)
            ratios = (
                failures / len(group) if group else None
            ), failures / failures_by_customer[c.customer_id]
            yield c.campaign_id, c.customer_id, c.campaign_name, len(
                group
            ), failures, *ratios


def ad_event_reconciliation(data):
    def classify_status(status):
        if not status:
            return "missing"
        if re.fullmatch(" *failure *", status, re.ASCII | re.IGNORECASE):
            return "failure" if status == "failure" else "failure_variant"
        return "other"

    for key, group in group_by(
        events(data), lambda e: (e.link, classify_status(e.status))
    ).items():
        yield *key, len(group), count_distinct(e.campaign_id for e in group), sum(
            not e.at for e in group
        )


def failure_streaks(data):
    valid_events = (
        e
        for e in events(data)
        if e.at and e.campaign_id is not None and e.status in ("failure", "success")
    )
    sorted_events = sorted(valid_events, key=lambda e: (e.at, e.failed))
    for campaign_id, group in group_by(sorted_events, lambda e: e.campaign_id).items():
        streak = []
        for event in [*group, None]:
            if event and event.failed:
                streak.append(event.at)
                continue
            if len(streak) > 3:
                yield campaign_id, streak[0], streak[-1], len(
                    streak
                ), event and event.at
            streak = []


def failing_customers_rolling(data):
    windowed_failures = (
        ((e.customer_id, e.at.date() + timedelta(days=n)), e.campaign_id)
        for e in linked(data)
        if e.failed and e.at
        for n in range(7)
    )
    windows = group_by(windowed_failures, lambda pair: pair[0])
    return [
        (*key, len(group), len(set(group)))
        for key, group in windows.items()
        if len(group) > 3
    ]


def upsert_campaign_days(data):
    campaign_events = (e for e in events(data) if e.campaign_id is not None)
    for key, group in group_by(
        campaign_events, lambda e: (e.campaign_id, e.at and e.at.date())
    ).items():
        last_failure = max((e.at for e in group if e.failed and e.at), default=None)
        yield *key, len(group), sum(e.failed for e in group), last_failure


def stream_failure_windows(data):
    valid_events = (e for e in linked(data) if e.at)
    for key, group in group_by(
        valid_events, lambda e: (e.customer_id, datetime.combine(e.at, time()))
    ).items():
        if (failures := sum(e.failed for e in group)) > 3:
            yield *key, failures, len(group), failures / len(group)
