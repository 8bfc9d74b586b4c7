"""Read golden sets and recorded responses, and write labelling results, as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaksieve.functions import strict_json
from leaksieve.operators.columns import evaluate_once
from leaksieve.operators.ordering import materialize_sorted_partitions
from leaksieve.session import checkpoint_frame
from leaksieve.sources.lines import read_lines, samples_from_lines
from leaksieve.sources.outputs import Output

UNNAMED_MODEL = "recorded"

# Field names and types of a result record, in output order.
RESULT_FIELDS = {
    "sensitivity": "string",
    "category": "string",
    "risk_score": "int",
    "confidence": "double",
    "rationale": "string",
    "needs_review": "boolean",
    "redactions": "map<string,int>",
    "model": "string",
    "error": "string",
}

_INDEX_SCHEMA = (
    "batch_id bigint, part int, first_line bigint, first_pos bigint, lines bigint"
)
_GOLDEN_LINE_SCHEMA = (
    "id string, golden_id string, text string, sensitivity string, category string"
)
_RECORDED_LINE_SCHEMA = "id string, golden_id string, model string, response string"


def read_golden_set(spark: SparkSession, path: str) -> DataFrame:
    """Read golden records with ``id`` (or ``golden_id``), ``text``, ``sensitivity`` and ``category``."""
    return _read_objects(spark, path, _GOLDEN_LINE_SCHEMA).selectExpr(
        "line_no",
        "coalesce(golden_id, id) AS golden_id",
        "text",
        "sensitivity",
        "category",
    )


def read_recorded_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read records with an id, an optional ``model`` and a ``response`` (JSON object or raw text)."""
    return _read_objects(spark, path, _RECORDED_LINE_SCHEMA).selectExpr(
        "line_no",
        f"coalesce(model, '{UNNAMED_MODEL}') AS model",
        "coalesce(golden_id, id) AS golden_id",
        "response",
    )


def write_result_lines(results_df: DataFrame, output: Output, name: str) -> str:
    """Write labelled results sorted by batch and input order, and return the output folder.

    Files under ``lines`` are split by size, so a file may hold many batches and a batch may span many files.
    The ``index`` table has one row per batch and ``part`` file, with the batch's first line in that file,
    that line's position in the batch (both 1-based), and the number of ``lines``.
    """
    sort_columns = ["batch_id", "line_no", "sample_id"]
    json_line = F.to_json(F.struct(*RESULT_FIELDS), {"ignoreNullFields": "false"})
    lines_df = results_df.withColumnRenamed("found", "redactions").select(
        *sort_columns, json_line.alias("value")
    )
    # Sorting reads its input twice, so checkpoint to avoid recomputing the labels.
    sorted_df = materialize_sorted_partitions(checkpoint_frame(lines_df), sort_columns)
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("batch_id").orderBy("part")
    )
    index_df = (
        sorted_df.groupBy("batch_id", F.col("_slice").alias("part"))
        .agg(F.expr("min(_row) + 1 AS first_line"), F.expr("count(*) AS lines"))
        .withColumn("first_pos", cumulative_lines - F.col("lines") + 1)
    )
    with output.new_version(name) as folder:
        sorted_df.select("value").write.option("maxRecordsPerFile", 0).text(
            f"{folder}/lines"
        )
        index_df.write.parquet(f"{folder}/index")
    return folder


def read_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_result_lines`` as ``batch_id, pos, json_line`` and the typed result fields."""
    lines_df = read_lines(spark, f"{folder}/lines", keep_mark=False).selectExpr(
        "int(regexp_extract(file, 'part-([0-9]+)[^/]*$')) AS part",
        "pos AS line",
        "text",
    )
    positions_df = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .repartition("part")
        .selectExpr("*", "explode(sequence(0, lines - 1)) AS step")
        .selectExpr(
            "batch_id", "part", "first_line + step AS line", "first_pos + step AS pos"
        )
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RESULT_FIELDS.items()
    )
    return (
        lines_df.join(positions_df.hint("merge"), ["part", "line"])
        .withColumn("result", F.from_json("text", schema, {"mode": "FAILFAST"}))
        .selectExpr("batch_id", "pos", "text AS json_line", "result.*")
        .withColumn("redactions", F.to_json("redactions"))
    )


def _read_objects(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parse JSON Lines into ``line_no`` and the ``schema`` fields. Skip blank lines; fail on malformed ones.

    The error reports the file and record number but omits the content, which may be sensitive.
    """
    text = F.col("text")
    error_message = F.format_string(
        "record %d of %s is not a JSON object", "line_no", "file"
    )
    record = F.when(
        text.startswith("{") & strict_json.is_json(text), F.from_json(text, schema)
    )
    lines_df = samples_from_lines(spark, path, keep_mark=False)
    validated_df = evaluate_once(
        lines_df, ["sample_id"], record=record.otherwise(F.raise_error(error_message))
    )
    return validated_df.selectExpr("sample_id AS line_no", "record.*")
