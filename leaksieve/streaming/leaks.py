"""Streaming jobs over samples. Masking precedes all stateful steps, so state and sinks never hold raw text."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leaksieve.functions.times import micros_between, period_index
from leaksieve.operators.columns import latest
from leaksieve.operators.copies import once_per_sample
from leaksieve.operators.credentials import find_exposures
from leaksieve.operators.leaks import count_findings_by_label
from leaksieve.operators.redaction import DEFAULT_SALT, mask_samples, with_redactions
from leaksieve.session import cached
from leaksieve.sources.merged_table import MergedTable, appending
from leaksieve.sources.outputs import Output
from leaksieve.streaming.base import StreamJob, upsert_stateful


class RedactedSamples(StreamJob):
    """Write masked samples to a Parquet table. The only state is the sample IDs used for deduplication."""

    name = "redacted_samples"

    def __init__(self, samples: DataFrame, output: Output) -> None:
        super().__init__(output)
        masked = with_redactions(mask_samples(samples))
        self._rows = masked.select(
            "sample_id", "sent_at", "channel", "redacted", "redactions", "total"
        )

    def writer(self) -> DataStreamWriter:
        sink = once_per_sample(self._rows).writeStream.format("parquet")
        return sink.option("path", self.output.path(self.name))

    def read(self) -> DataFrame:
        return self.output.spark.read.schema(self._rows.schema).parquet(
            self.output.path(self.name)
        )


class LeakWindows(StreamJob):
    """Count findings per channel and label over sliding event-time windows."""

    name = "leak_windows"

    def __init__(
        self,
        samples: DataFrame,
        output: Output,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
    ) -> None:
        super().__init__(output)
        self._samples = samples
        self._window = F.window("sent_at", window_duration, slide_duration)
        # Counts increase monotonically, so the row with the highest count is the latest version.
        self._table = MergedTable(
            output,
            self.name,
            "window_start timestamp, channel string, label string, findings bigint, samples bigint",
            partial(
                latest, keys=["window_start", "channel", "label"], order=["findings"]
            ),
        )

    def writer(self) -> DataStreamWriter:
        updates = (
            count_findings_by_label(mask_samples(self._samples), "sent_at", "channel")
            .groupBy(self._window, "channel", "label")
            .agg(F.sum("findings").alias("findings"), F.count("*").alias("samples"))
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )
        return updates.writeStream.outputMode("update").foreachBatch(
            partial(upsert_stateful, self._table)
        )

    def read(self) -> DataFrame:
        return self._table.read()


class LeakBursts(StreamJob):
    """Sessionize each sender's leaking samples into bursts with no gap longer than ``gap_minutes``.

    Spark's session windows either drop late rows or rewrite all sessions in every micro-batch. Instead,
    all bursts are stored as intervals, including those below ``min_samples``, and the table's merge
    function combines intervals bridged by a late-arriving sample.
    """

    name = "leak_bursts"

    def __init__(
        self,
        samples: DataFrame,
        output: Output,
        gap_minutes: int = 30,
        min_samples: int = 3,
    ) -> None:
        super().__init__(output)
        self._samples = samples
        self._min_samples = min_samples
        self._table = MergedTable(
            output,
            self.name,
            "sender_id bigint, started_at timestamp, ended_at timestamp, samples bigint, findings bigint",
            partial(join_bursts, gap_seconds=60 * gap_minutes),
        )

    def writer(self) -> DataStreamWriter:
        leaking_samples = mask_samples(
            self._samples.where("sender_id IS NOT NULL")
        ).where("total > 0")
        deduplicated = once_per_sample(
            leaking_samples.select("sample_id", "sender_id", "sent_at", "total")
        )
        bursts = deduplicated.selectExpr(
            "sender_id",
            "sent_at AS started_at",
            "sent_at AS ended_at",
            "1L AS samples",
            "total AS findings",
        )
        return bursts.writeStream.foreachBatch(
            lambda batch_df, batch_id: upsert_stateful(
                self._table, self._table.combine(batch_df), batch_id
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().where(F.col("samples") >= self._min_samples)


def join_bursts(bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each sender's intervals that are at most ``gap_seconds`` apart.

    Intervals that start in the same time bucket of that length always belong to the same burst.
    Pre-aggregating them limits the window function to one row per bucket, even for high-volume senders.
    """
    agg_exprs = [
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
        F.expr("sum(samples) AS samples"),
        F.expr("sum(findings) AS findings"),
    ]
    sender_window = Window.partitionBy("sender_id").orderBy("slot")
    prev_max_end = F.max("ended_at").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.groupBy(
            "sender_id", period_index(F.col("started_at"), gap_seconds).alias("slot")
        )
        .agg(*agg_exprs)
        .withColumn(
            "after_pause",
            micros_between(prev_max_end, F.col("started_at")) > gap_seconds * 10**6,
        )
        .withColumn("burst", F.count_if("after_pause").over(sender_window))
        .groupBy("sender_id", "burst")
        .agg(*agg_exprs)
        .drop("burst")
    )


class NewSecrets(StreamJob):
    """Maintain a registry of each credential's earliest exposure, and alert once when it first arrives.

    The state records the micro-batch in which each credential first arrived, so detecting new
    credentials does not require a registry lookup.
    """

    name = "secret_register"

    _ENTRY = (
        "label string, fingerprint string, first_seen timestamp, sample_id bigint,"
        " sender_id bigint, channel string"
    )
    _EARLIEST = "min((first_seen, sample_id, sender_id, channel)) AS earliest"

    def __init__(
        self, samples: DataFrame, output: Output, salt: str = DEFAULT_SALT
    ) -> None:
        super().__init__(output)
        self._exposures = find_exposures(samples, salt).withColumnRenamed(
            "sent_at", "first_seen"
        )
        self._register = MergedTable(
            output, self.name, self._ENTRY, self._keep_earliest
        )
        self._alerts = MergedTable(output, "secret_alerts", self._ENTRY, appending)

    def writer(self) -> DataStreamWriter:
        updates = (
            self._exposures.withColumn("arrived", F.current_timestamp())
            .groupBy("fingerprint", "label")
            .agg(
                F.expr(self._EARLIEST), F.expr("min(arrived) = max(arrived) AS is_new")
            )
            .select("label", "fingerprint", "earliest.*", "is_new")
        )
        return updates.writeStream.outputMode("update").foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self._register.read()

    def alerts(self) -> DataFrame:
        """Return one alert per credential, as of the micro-batch in which it first arrived."""
        return self._alerts.read()

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            self._alerts.merge(updates.where("is_new").drop("is_new"), batch_id)
            upsert_stateful(self._register, updates.drop("is_new"), batch_id)

    def _keep_earliest(self, entries: DataFrame) -> DataFrame:
        earliest = entries.groupBy("fingerprint", "label").agg(F.expr(self._EARLIEST))
        return earliest.select("label", "fingerprint", "earliest.*")
