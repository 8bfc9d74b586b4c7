"""Daily event and failure counts per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leaksieve.operators.campaigns import add_up_campaign_days, campaign_days
from leaksieve.sources.merged_table import MergedTable
from leaksieve.sources.outputs import Output

_CAMPAIGN_DAY_SCHEMA = "campaign_id bigint, event_day date, n_events bigint, failures bigint, last_failure_at timestamp"


class CampaignDayStore:
    """Additive daily counts per campaign. Late events update their event day, and load order does not matter."""

    def __init__(self, output: Output) -> None:
        self._table = MergedTable(
            output, "campaign_days", _CAMPAIGN_DAY_SCHEMA, add_up_campaign_days
        )

    def add_load(self, events_df: DataFrame, load_id: int | str) -> bool:
        """Add events to the daily counts. Events have no unique key, so ``load_id`` makes replays idempotent."""
        return self._table.merge(campaign_days(events_df), load_id)

    def read(self) -> DataFrame:
        return self._table.read()
