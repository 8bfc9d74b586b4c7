"""Jobs that label samples from a log of model calls and publish the labels for downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaksieve.operators import answers, batches, labelling, prompts, review
from leaksieve.operators.copies import once_per_sample, with_text
from leaksieve.operators.labelling import REVIEW_THRESHOLD
from leaksieve.operators.redaction import mask_samples, redact, filter_non_blank_samples
from leaksieve.sources import filesystem, json_lines
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import Tables, spread
from leaksieve.stores.results import ResultStore
from leaksieve.taxonomy import Taxonomy

NO_SAMPLES_MESSAGE = "there is no sample to label"


class LabellingInputs:
    """Loads the samples, call log and taxonomy of a data directory and derives labelling results.

    Catalyst prunes the columns that a job does not use before they are shuffled.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
    ) -> None:
        self.tables = Tables(spark, data_dir)
        self.taxonomy = self.tables.taxonomy()
        self.threshold = threshold

    def masked_samples(self) -> DataFrame:
        return mask_samples(self.tables.samples())

    def raw_samples(self) -> DataFrame:
        """Return unmasked, non-blank samples for jobs that need no text or mask only a few rows later."""
        return filter_non_blank_samples(self.tables.read("text_samples"))

    def judged_calls(self) -> DataFrame:
        return answers.judge_calls(
            self.tables.read_spread("model_calls"), self.taxonomy
        )

    def decisions(self) -> DataFrame:
        return self.tables.read("review_decisions")

    def results_of(self, samples: DataFrame, explained: bool = False) -> DataFrame:
        """Label ``samples``. The large ``rationale`` column is included only if ``explained`` is set."""
        validated_calls = (
            self.judged_calls() if explained else self.judged_calls().drop("rationale")
        )
        return labelling.classify(
            samples, validated_calls, self.taxonomy, self.threshold
        )

    def masked_results(self) -> DataFrame:
        """Return the results with the masked text and redaction counts."""
        return self.results_of(self.masked_samples())

    def bare_results(self, explained: bool = False) -> DataFrame:
        """Return the results without sample text, to avoid masking it and sorting it with the responses."""
        return self.results_of(self.raw_samples().drop("text"), explained)


def require_samples(samples: DataFrame) -> None:
    """Raise ``ValueError`` if there are no non-blank samples, since empty input is usually a mistake."""
    if filter_non_blank_samples(samples).isEmpty():
        raise ValueError(NO_SAMPLES_MESSAGE)


def publish_results(
    results: DataFrame,
    output: Output,
    strict: bool = False,
    *,
    is_ordered: bool = False,
) -> DataFrame:
    """Write the results of masked samples as JSON lines in input order, then read back and return them.

    Each line includes its sample's source. With ``strict``, a failed sample aborts the write and
    nothing is published. Set ``is_ordered`` if the results come from ``batches.sort_by_input_order``.
    """
    if strict:
        error_expr = F.raise_error(
            F.format_string("sample %d has no answer", "sample_id")
        )
        results = results.where(
            F.when(F.col("outcome") == "failed", error_expr).otherwise(True)
        )
    source_cols = [
        name for name in ("batch_id", "line_no", "file") if name in results.columns
    ]
    sorted_results = (
        results if is_ordered else results.orderBy("batch_id", *batches.INPUT_ORDER)
    )
    output_cols = ["sample_id", *source_cols, "outcome", *json_lines.RESULT_FIELDS]
    records = sorted_results.withColumnRenamed("found", "redactions").select(
        *output_cols
    )
    published = output.publish("labels", records, "json")
    return published.drop(*source_cols).withColumn(
        "redactions", F.to_json("redactions")
    )


def label_from_log(
    samples: DataFrame,
    calls: DataFrame,
    taxonomy: Taxonomy,
    output: Output,
    threshold: float = REVIEW_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Label samples from a table or any ``sources.lines`` reader, and publish the results."""
    labelling.validate_threshold(threshold)
    require_samples(samples)
    validated_calls = answers.judge_calls(spread(calls), taxonomy)
    results = labelling.classify(
        mask_samples(spread(samples)), validated_calls, taxonomy, threshold
    )
    return publish_results(results, output, strict)


def classify_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = REVIEW_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Assign a sensitivity label to every sample from the logged model responses.

    Uses the earliest response per attempt; see ``operators.labelling.classify`` for the outcomes.
    Results are published as JSON lines in input order, without the text. With ``strict``, a sample
    without a response fails the job.
    """
    tables = Tables(spark, data_dir)
    samples = tables.read("text_samples")
    calls = tables.read("model_calls")
    return label_from_log(
        samples, calls, tables.taxonomy(), Output(spark, out_dir), threshold, strict
    )


def classify_pending(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Incrementally label the samples still pending after previous runs with the same ``out_dir``.

    New and failed samples are labelled and upserted into the stored results, which are returned with
    the first and last run that wrote each row.
    """
    tables = Tables(spark, data_dir)
    store = ResultStore(Output(spark, out_dir))
    samples = tables.read("text_samples")
    calls = tables.read("model_calls")
    store.label_pending(store.next_run(), samples, calls, tables.taxonomy(), threshold)
    return store.read()


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every logged model response.

    The verdict is the first of 'invalid_json', 'schema_error', 'bad_sensitivity' and 'bad_category'
    that applies, otherwise 'valid'. Parsed fields are populated only for valid responses. Numbers may
    be encoded as strings or booleans, and labels must match the taxonomy exactly.
    """
    return answers.extract_typed_answers(
        LabellingInputs(spark, data_dir).judged_calls()
    )


def build_prompts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the prompts for a model that runs externally.

    Each sample becomes a JSON line with its delimited masked text and the allowed levels and
    categories. The system prompt is published once alongside the requests.
    """
    inputs = LabellingInputs(spark, data_dir)
    output = Output(spark, out_dir)
    output.write_text("system_prompt", prompts.system_prompt(inputs.taxonomy))
    terms = {
        "levels": inputs.taxonomy.level_names,
        "categories": inputs.taxonomy.categories,
    }
    requests = once_per_sample(prompts.build_initial_requests(inputs.masked_samples()))
    requests_with_terms = requests.withColumns(
        {name: F.lit(", ".join(values)) for name, values in terms.items()}
    )
    return output.publish("requests", requests_with_terms, "json")


def build_repair_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build repair prompts for the samples whose first response was invalid.

    Each repeats the initial prompt and adds the validation error. Samples that already have a logged
    repair are included.
    """
    inputs = LabellingInputs(spark, data_dir)
    rejected = prompts.filter_needing_repair(
        inputs.raw_samples().select("sample_id"), inputs.judged_calls()
    )
    return prompts.build_repair_requests(
        redact(with_text(rejected, inputs.raw_samples()))
    )


def batch_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Publish a report of every batch with one row per sample.

    Samples are numbered from 1 in input order, with their label, redaction count and a preview of
    their masked text. Failed samples keep their position.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    report = batches.batch_report(
        inputs.results_of(batches.with_preview(inputs.masked_samples()))
    )
    return Output(spark, out_dir).publish("batch_report", report)


def batch_summary(
    spark: SparkSession, data_dir: str, *, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Aggregate the results into one row per batch.

    Counts samples, failures, results per level, redactions and flags among the labelled samples, and
    the tokens of the responses that were used.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    return batches.batch_summary(inputs.masked_results(), inputs.taxonomy)


def export_result_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Export the labels as JSON lines ordered by batch, with an index of each batch's location.

    Failed samples are excluded and input order is preserved. Returns the lines read back from the
    files, each with its position and parsed fields.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    results = labelling.filter_labelled(
        inputs.results_of(inputs.masked_samples(), explained=True)
    )
    export_dir = json_lines.write_result_lines(
        results, Output(spark, out_dir), "result_lines"
    )
    return json_lines.read_result_lines(spark, export_dir)


def route_by_sensitivity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Assign each masked sample a route and publish the samples partitioned by route.

    Failed samples go to 'retry', flagged ones to 'review', those at the highest level to 'quarantine',
    and only the rest to 'release'.

    Consumers may already have read released data, so a rerun also publishes ``revoked_releases``. It
    lists each sample released by a previous run but not by this one, with its current ``route`` and
    the earlier file, ``released_in``, from which it should be purged.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    output = Output(spark, out_dir)
    previous_release_paths = [
        f"{version.path}/route=release" for version in output.versions("routes")
    ]
    routed = output.publish(
        "routes",
        review.route(inputs.masked_results(), inputs.taxonomy),
        partition_by=["route"],
    )
    released = spark.createDataFrame([], "sample_id bigint, released_in string").limit(
        0
    )
    if existing_paths := [
        path for path in previous_release_paths if filesystem.exists(spark, path)
    ]:
        previous_releases = spark.read.schema("sample_id bigint").parquet(
            *existing_paths
        )
        released = previous_releases.selectExpr(
            "sample_id", "_metadata.file_path AS released_in"
        )
    current_routes = released.join(
        routed.select("sample_id", "route"), "sample_id", "left"
    )
    output.write(
        "revoked_releases", current_routes.where("route IS DISTINCT FROM 'release'")
    )
    return routed
