"""Shared utilities for external calls: HTTP transport, retry policy and concurrency limits."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaksieve.session import new_scratch_dir, ship_with_tasks

ship_with_tasks(__name__)

Transport = Callable[[urllib.request.Request, float], bytes]
Handler = Callable[[dict], Iterable[dict]]

# One input row can produce many large responses, so tasks emit them in batches of this size.
_REPLY_BATCH_SIZE = 2_000


class CallFailed(Exception):
    """Raised when a call fails. ``status`` is the HTTP status, or None for a timeout or connection error."""

    def __init__(self, status: int | None) -> None:
        super().__init__(status)
        self.status = status

    @property
    def is_transient(self) -> bool:
        return self.status is None or self.status == 429 or self.status >= 500


def is_instance_by_name(error: Exception | None, error_type: type[Exception]) -> bool:
    """Check ``isinstance`` by class name, since a task may see both pickled and installed copies of a class."""
    return any(base.__name__ == error_type.__name__ for base in type(error).__mro__)


@dataclass(frozen=True)
class CallLimits:
    """Concurrency and retry limits for calls to a service.

    ``concurrency`` caps concurrent calls across the cluster. Transient failures are retried for up to
    ``max_tries`` total attempts, with exponential backoff starting at ``first_pause`` seconds.
    """

    concurrency: int = 4
    max_tries: int = 4
    first_pause: float = 1.0

    def __post_init__(self) -> None:
        if self.concurrency < 1 or self.max_tries < 1 or self.first_pause < 0:
            raise ValueError(
                f"concurrency and tries must be positive, the pause not negative: {self}"
            )

    def tries(self) -> Iterator[int]:
        """Yield each attempt number, backing off before every retry."""
        for attempt in range(1, self.max_tries + 1):
            if attempt > 1:
                time.sleep(self.first_pause * 2 ** (attempt - 2))
            yield attempt


class StopMark:
    """A marker file that signals all tasks to stop making calls, polled at most once per second.

    If ``path`` is not accessible from Python workers, the marker only stops the task that sets it.
    """

    def __init__(self, path: str) -> None:
        self._uri = path.replace("s3a://", "s3://")
        self._is_set, self._next_look = False, 0.0

    def set(self) -> None:
        self._is_set = True
        with suppress(OSError, pa.ArrowException):
            fs, path = FileSystem.from_uri(self._uri)
            fs.open_output_stream(path).close()

    def is_set(self) -> bool:
        if not self._is_set and time.monotonic() >= self._next_look:
            self._next_look = time.monotonic() + 1
            with suppress(OSError, pa.ArrowException):
                fs, path = FileSystem.from_uri(self._uri)
                if fs.get_file_info(path).type == FileType.File:
                    self._is_set = True
        return self._is_set


def send_over_http(request: urllib.request.Request, timeout: float) -> bytes:
    """Send a request and return the response body, or raise ``CallFailed``. This is the default transport."""
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.read()
    except urllib.error.HTTPError as error:
        raise CallFailed(error.code) from None
    except (OSError, http.client.HTTPException):
        raise CallFailed(None) from None


def call_per_row(
    df: DataFrame, handler_factory: Callable[[], Handler], schema: str, concurrency: int
) -> DataFrame:
    """Apply a handler to each row, at most ``concurrency`` at a time, returning rows matching ``schema``.

    Concurrency is split across tasks, and across threads when it exceeds the core count, since calls are
    I/O-bound. Each task creates its own handler. Materialise the result before reusing it: every
    evaluation repeats the calls, as does a task retry.
    """
    num_tasks = min(concurrency, df.sparkSession.sparkContext.defaultParallelism)
    num_threads = concurrency // num_tasks
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        handler = handler_factory()
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                responses = chain.from_iterable(
                    (pool.map if num_threads > 1 else map)(handler, batch.to_pylist())
                )
                while chunk := list(islice(responses, _REPLY_BATCH_SIZE)):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.repartition(num_tasks).mapInArrow(process_partition, schema)


def call_in_waves(
    df: DataFrame,
    handler_factory: Callable[[], Handler],
    schema: str,
    concurrency: int,
    num_batches: int,
) -> DataFrame:
    """Run ``call_per_row`` in ``num_batches`` sequential batches, writing responses to shared storage.

    Running more tasks at once could exceed ``concurrency``, so batching is used to keep tasks short. A
    retried task then repeats only its calls from one batch.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(df.sparkSession)
    for batch in _split_into_ranges(df, num_batches):
        call_per_row(batch, handler_factory, schema, concurrency).write.mode(
            "append"
        ).parquet(scratch_dir)
    return spark.read.schema(schema).parquet(scratch_dir)


def _split_into_ranges(df: DataFrame, num_ranges: int) -> Iterable[DataFrame]:
    """Range-partition ``df`` into DataFrames of roughly equal size that can be read independently."""
    if num_ranges <= 1:
        return [df]
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(df.sparkSession)
    partitioned = df.repartitionByRange(num_ranges, *df.columns).withColumn(
        "range_no", F.spark_partition_id()
    )
    partitioned.write.partitionBy("range_no").parquet(scratch_dir)
    staged = spark.read.schema(partitioned.schema).parquet(scratch_dir)
    return (
        staged.where(F.col("range_no") == range_no).drop("range_no")
        for range_no in range(num_ranges)
    )
