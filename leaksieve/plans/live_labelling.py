"""Jobs that label samples by calling a model."""

from __future__ import annotations

import hashlib
import logging
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaksieve.errors import DataError, OutOfCredit
from leaksieve.functions.text import sha256
from leaksieve.operators import batches, labelling, prompts
from leaksieve.operators.answers import judge_calls
from leaksieve.operators.copies import once_per_sample
from leaksieve.operators.labelling import (
    FIRST_ATTEMPT,
    REPAIR_ATTEMPT,
    REVIEW_THRESHOLD,
)
from leaksieve.operators.redaction import mask_samples
from leaksieve.operators.skew import broadcast_or_salted_join
from leaksieve.plans.labelling import NO_SAMPLES_MESSAGE, publish_results
from leaksieve.remote.calling import CallLimits
from leaksieve.remote.hosted_model import HostedModel
from leaksieve.remote.model_client import OUT_OF_CREDIT, MissingApiKey, ModelClient, ask
from leaksieve.session import new_scratch_dir, temporarily, materialize_as_parquet
from leaksieve.sources.lines import samples_from_lines
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import SCHEMAS, Tables, spread
from leaksieve.taxonomy import Taxonomy

log = logging.getLogger(__name__)

CALL_LOG = "call_log"
SAMPLES_PER_WAVE = 1_000_000

# Number of low bits in a call id that encode the task and row. The high bits hold the log part number.
_PART_BITS = 48
_REQUEST_KEY = ["sample_id", "request_digest"]


class LiveRun(NamedTuple):
    """The published outputs of a live labelling run."""

    labels: DataFrame
    batch_report: DataFrame
    batch_summary: DataFrame


class LiveLabeller:
    """Labels samples through ``client`` and logs every call using the ``model_calls`` schema.

    Prompts are sent in waves, and each wave's responses are persisted before they are read. Downstream
    steps therefore cannot trigger a call, and losing an executor repeats only its share of one wave.
    With ``resume``, responses from previous runs with the same output directory are reused if the
    sample, model, system prompt and user prompt all match. Otherwise the model is called again.
    """

    def __init__(
        self,
        client: ModelClient,
        model: str,
        taxonomy: Taxonomy,
        output: Output,
        limits: CallLimits = CallLimits(),
        *,
        strict: bool = False,
        resume: bool = False,
        samples_per_wave: int = SAMPLES_PER_WAVE,
    ) -> None:
        self._client = client
        self._model = model
        self._taxonomy = taxonomy
        self._output = output
        self._limits = limits
        self._strict = strict
        self._samples_per_wave = samples_per_wave
        self._log_parts = (
            [part.path for part in output.versions(CALL_LOG)] if resume else []
        )
        self._is_resumed = bool(self._log_parts)

    def label(
        self, samples: DataFrame, threshold: float = REVIEW_THRESHOLD
    ) -> DataFrame:
        """Label ``samples`` by calling the model, and return results as in ``labelling.classify``.

        A failed call affects only its own sample, except in strict mode. A missing API key or exhausted
        credit always fails the job, after the responses already paid for have been logged.
        """
        labelling.validate_threshold(threshold)
        masked = materialize_as_parquet(once_per_sample(mask_samples(spread(samples))))
        num_waves = math.ceil(masked.count() / self._samples_per_wave)
        if not num_waves:
            raise ValueError(NO_SAMPLES_MESSAGE)

        requests = prompts.build_initial_requests(masked).selectExpr(
            "sample_id", "user_prompt AS prompt"
        )
        paired = labelling.pair_with_answers(
            masked, self._answers_to(requests, FIRST_ATTEMPT, num_waves)
        )
        paired = paired.withColumn(
            "_rejected",
            F.expr("if(first_answer.verdict != 'valid', first_answer, NULL)"),
        )
        scratch_dir = new_scratch_dir(samples.sparkSession)
        results = _append_results(
            scratch_dir,
            labelling.resolve_labels(paired, self._taxonomy, threshold),
            F.isnull("_rejected"),
        )

        rejected = results.where("NOT _is_final").select(
            *masked.columns, F.col("_rejected").alias("first_answer")
        )
        results = _append_results(
            scratch_dir, self._repair(rejected, num_waves, threshold), F.lit(True)
        )
        return results.where("_is_final").drop("_is_final")

    def label_and_report(
        self, samples: DataFrame, threshold: float = REVIEW_THRESHOLD
    ) -> LiveRun:
        """Run ``label`` on the samples, and publish the labels, batch report and batch summary."""
        input_cols = [
            "sample_id",
            "batch_id",
            "line_no",
            "text",
            *(["file"] if "file" in samples.columns else []),
        ]
        results = batches.sort_by_input_order(
            batches.with_preview(self.label(samples.select(*input_cols), threshold))
        )
        reports = self._output.publish_together(
            batch_report=batches.batch_report(results, is_ordered=True),
            batch_summary=batches.batch_summary(results, self._taxonomy),
        )
        return LiveRun(
            publish_results(results, self._output, is_ordered=True), **reports
        )

    def calls(self) -> DataFrame:
        """Return the call log."""
        return self._read_log(*self._log_parts)

    def _repair(
        self, rejected: DataFrame, num_waves: int, threshold: float
    ) -> DataFrame:
        """Send repair prompts for the samples with an invalid first response, and label those samples."""
        repairs = prompts.build_repair_requests(prompts.filter_needing_repair(rejected))
        requests = repairs.selectExpr("sample_id", "repair_prompt AS prompt")
        responses = rejected.selectExpr(
            "sample_id", f"{FIRST_ATTEMPT} AS attempt", "first_answer.*"
        )
        responses = responses.unionByName(
            self._answers_to(requests, REPAIR_ATTEMPT, num_waves).select(
                *responses.columns
            )
        )
        return labelling.classify(
            rejected.drop("first_answer", "repair_answer"),
            responses,
            self._taxonomy,
            threshold,
        )

    def _answers_to(
        self, requests: DataFrame, attempt: int, num_waves: int
    ) -> DataFrame:
        """Send the ``requests`` that have no logged response yet, and return all responses with verdicts."""
        attempt_filter = F.col("attempt") == attempt
        config_hash = hashlib.sha256(
            repr((self._model, prompts.system_prompt(self._taxonomy))).encode()
        ).hexdigest()
        all_requests = requests = requests.withColumn(
            "request_digest", sha256(F.col("prompt"), salt=config_hash)
        )
        if self._is_resumed:
            successful_calls = self.calls().where(
                attempt_filter & (F.col("http_status") == 200)
            )
            requests = requests.join(successful_calls, _REQUEST_KEY, "left_anti")
        requests = requests.withColumn(
            "wave", F.pmod(F.hash("sample_id"), F.lit(num_waves))
        )
        if num_waves > 1:
            requests = Output(self._output.spark).publish(
                "requests", requests, partition_by=["wave"]
            )
        for wave in range(num_waves):
            self._send(requests.where(F.col("wave") == wave), attempt)
        calls = self.calls().where(attempt_filter)
        return judge_calls(
            (
                calls.join(all_requests, _REQUEST_KEY, "left_semi")
                if self._is_resumed
                else calls
            ),
            self._taxonomy,
        )

    def _send(self, requests: DataFrame, attempt: int) -> None:
        system_prompt = prompts.system_prompt(self._taxonomy)
        call_id_offset = self._output.last_number(CALL_LOG) << _PART_BITS
        calls = ask(
            requests, system_prompt, self._client, self._limits, self._strict
        ).withColumns(
            {
                "call_id": F.monotonically_increasing_id() + call_id_offset,
                "attempt": F.lit(attempt),
                "model": F.lit(self._model),
            }
        )
        self._log_parts.append(self._output.write(CALL_LOG, calls))
        self._account_for(self._read_log(self._log_parts[-1]))

    def _account_for(self, calls: DataFrame) -> None:
        totals = calls.selectExpr(
            "count(*) AS calls",
            "coalesce(sum(total_tokens), 0) AS tokens",
            "count(failure) AS failed",
            "sort_array(collect_set(failure)) AS causes",
            f"count_if(http_status = {OUT_OF_CREDIT}) AS unpaid",
        ).first()
        log.info("%d calls used %d tokens", totals.calls, totals.tokens)
        if MissingApiKey.__name__ in totals.causes:
            raise MissingApiKey(f"the executors have no API key for {self._model}")
        if totals.unpaid:
            raise OutOfCredit(
                f"the service behind {self._model} reports that credit has run out"
            )
        if totals.failed:
            message = f"prompts without an answer: {totals.failed} ({', '.join(totals.causes)})"
            if self._strict:
                raise DataError(message)
            log.warning(message)

    def _read_log(self, *paths: str) -> DataFrame:
        reader = self._output.spark.read.schema(
            f"{SCHEMAS['model_calls']}, failure string, request_digest string"
        )
        return reader.parquet(*paths)


def classify_files(
    path: str,
    client: ModelClient,
    model: str,
    taxonomy: Taxonomy,
    output: Output,
    limits: CallLimits = CallLimits(),
    *,
    batch_folders: bool = False,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Label every line of the text files under ``path`` through ``client``, continuing if a line fails.

    See ``samples_from_lines`` for batching and ``label_and_report`` for the published outputs. Returns the
    batch report with each batch's summary joined to its rows.
    """
    samples = samples_from_lines(output.spark, path, batch_folders)
    run = LiveLabeller(client, model, taxonomy, output, limits).label_and_report(
        samples, threshold
    )
    rename_map = {
        name: f"batch_{name}"
        for name in run.batch_summary.columns
        if name != "batch_id"
    }
    return broadcast_or_salted_join(
        run.batch_report,
        run.batch_summary.withColumnsRenamed(rename_map),
        ["batch_id"],
        ["pos"],
    )


def classify_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    hosted: HostedModel,
    limits: CallLimits = CallLimits(),
    threshold: float = REVIEW_THRESHOLD,
    resume: bool = False,
) -> DataFrame:
    """Label the samples in ``data_dir`` with a hosted model, sending it only masked text.

    Publishes the same labels as ``classify_samples``, and a call log with the status and token usage of
    every call. Rate limits, server errors and timeouts are retried within ``limits``.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, out_dir)
    labeller = LiveLabeller(
        hosted, hosted.model, tables.taxonomy(), output, limits, resume=resume
    )
    return publish_results(
        labeller.label(tables.read("text_samples"), threshold), output
    )


def _append_results(path: str, results: DataFrame, is_final: Column) -> DataFrame:
    """Append to the table at ``path`` and return the full table. Filters on ``_is_final`` prune partitions."""
    spark = results.sparkSession
    results_with_flag = results.withColumn("_is_final", is_final)
    # Allowing more writers than partition values lets a task keep both files open instead of sorting by partition.
    with temporarily(spark, "spark.sql.maxConcurrentOutputFileWriters", 3):
        results_with_flag.write.mode("append").partitionBy("_is_final").parquet(path)
    return spark.read.schema(results_with_flag.schema).parquet(path)
