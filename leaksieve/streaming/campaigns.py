"""Failure reports over a stream of advertising events.

Each micro-batch runs through the batch operators, which pre-aggregate by campaign before joining, and
its counts are merged into a stored table. A stream-static join would be skewed, sending every event of
a hot campaign to one task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leaksieve.functions.times import parse_utc
from leaksieve.operators import campaigns as reports
from leaksieve.operators.columns import latest
from leaksieve.operators.skew import prefilter_by_keys
from leaksieve.session import checkpoint_frame, run_concurrently
from leaksieve.sources.merged_table import MergedTable, appending
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import SCHEMAS
from leaksieve.streaming.base import StreamJob


class _CustomerReport(StreamJob):
    def __init__(
        self,
        events: DataFrame,
        campaigns: DataFrame,
        customers: DataFrame,
        output: Output,
        threshold: int = reports.FAILURE_THRESHOLD,
    ) -> None:
        super().__init__(output)
        self._events = events
        self._campaigns = campaigns
        self._customers = customers
        self._threshold = threshold


class FailingCustomers(_CustomerReport):
    """Report customers with more than ``threshold`` failures since the stream started.

    Each micro-batch updates the running totals and upserts only the affected customers into the
    ``live_failing_customers`` report table.
    """

    name = "customer_failures"

    def writer(self) -> DataStreamWriter:
        return self._events.where("status = 'failure'").writeStream.foreachBatch(
            self._store
        )

    def read(self) -> DataFrame:
        return self._report.read().select("customer_id", "customer", "failures")

    @property
    def _totals(self) -> MergedTable:
        schema = "customer_id bigint, failures bigint"
        return MergedTable(
            self.output,
            self.name,
            schema,
            reports.add_up_failures,
            bucket_by="customer_id",
        )

    @property
    def _report(self) -> MergedTable:
        # Counts increase monotonically, so the row with the highest count is the latest version.
        keep_latest = partial(latest, keys=["customer_id"], order=["failures"])
        schema = "customer_id bigint, customer string, failures bigint"
        return MergedTable(self.output, "live_failing_customers", schema, keep_latest)

    def _store(self, events: DataFrame, batch_id: int) -> None:
        failure_counts = checkpoint_frame(
            reports.count_failures_by_customer(events, self._campaigns)
        )
        self._totals.merge(failure_counts, batch_id)
        customers = prefilter_by_keys(self._customers, failure_counts, "customer_id")
        self._report.merge(
            reports.get_customers_over_threshold(
                self._totals.lookup(failure_counts), customers, self._threshold
            ),
            batch_id,
        )


class FailureWindows(_CustomerReport):
    """Report the calendar days on which a customer had more than ``threshold`` failures."""

    name = "customer_days"

    def writer(self) -> DataStreamWriter:
        return self._events.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        return (
            self._days.read()
            .where(F.col("failures") > self._threshold)
            .join(self._customers.select("customer_id"), "customer_id")
            .selectExpr(
                "customer_id",
                "window_start",
                "failures",
                "n_events",
                "failures / n_events AS failure_rate",
            )
        )

    def undated_events(self) -> DataFrame:
        """Return the events quarantined because ``dt`` is not a valid timestamp."""
        return self._quarantine.read()

    @property
    def _days(self) -> MergedTable:
        schema = "customer_id bigint, window_start timestamp, n_events bigint, failures bigint"
        return MergedTable(self.output, self.name, schema, reports.add_up_customer_days)

    @property
    def _quarantine(self) -> MergedTable:
        return MergedTable(
            self.output, "undated_events", SCHEMAS["ad_events"], appending
        )

    def _store(self, events: DataFrame, batch_id: int) -> None:
        invalid_events = events.where(parse_utc(F.col("dt")).isNull())
        run_concurrently(
            events.sparkSession,
            lambda: self._quarantine.merge(invalid_events, batch_id),
            lambda: self._days.merge(
                reports.customer_days(events, self._campaigns), batch_id
            ),
        )
