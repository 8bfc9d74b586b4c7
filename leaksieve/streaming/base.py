"""Base class and helpers for starting streaming jobs and storing and reading their results."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leaksieve.session import PARTITIONS_SETTING, get_shuffle_partitions, temporarily
from leaksieve.sources import filesystem
from leaksieve.sources.merged_table import MergedTable
from leaksieve.sources.outputs import Output

# Keys never expire, so keep state on disk and checkpoint only the changelog in each micro-batch.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
}


def upsert_stateful(table: MergedTable, rows: DataFrame, increment: int) -> None:
    """Upsert a micro-batch produced by a stateful operator.

    After a restart, Spark may replay a micro-batch that is already committed to the table. Its rows
    must still be evaluated, or the operator's state would not be saved.
    """
    if not table.merge(rows, increment):
        rows.write.format("noop").mode("append").save()


class StreamJob(ABC):
    """A streaming query and the output table it maintains."""

    name: str

    def __init__(self, output: Output) -> None:
        self.output = output

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the query and its sink, without setting a trigger or checkpoint location."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last committed micro-batch. Safe to call while the query runs."""

    def start(
        self, trigger_interval: str | None = None, num_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as '1 minute'; if omitted, process available input and stop.

        State is split into ``num_partitions``, defaulting to the shuffle partition count. Every partition is
        checkpointed in each micro-batch, and the count is fixed on first start. State is stored in RocksDB
        unless the session configures another provider.
        """
        spark = self.output.spark
        checkpoint_path = self.output.path(f"checkpoints/{self.name}")
        if self.output.last_number(self.name) and not filesystem.exists(
            spark, checkpoint_path
        ):
            raise RuntimeError(
                f"{checkpoint_path} is gone, so there is no telling what the table holds"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with ExitStack() as stack:
            stack.enter_context(
                temporarily(
                    spark,
                    PARTITIONS_SETTING,
                    num_partitions or get_shuffle_partitions(spark),
                )
            )
            for conf_key, default in _STATE_STORE_DEFAULTS.items():
                stack.enter_context(
                    temporarily(spark, conf_key, spark.conf.get(conf_key, default))
                )
            return (
                self.writer()
                .option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )

    def run(
        self, trigger_interval: str | None = None, num_partitions: int | None = None
    ) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        self.start(trigger_interval, num_partitions).awaitTermination()
        return self.read()
