"""Reports on the model call log: format errors, repairs, retries, cost and latency.

Arguments named ``judged_calls`` come from ``answers.judge_calls``. The log may contain duplicate
rows; every report counts each call once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaksieve.functions.times import micros_between, utc_day
from leaksieve.operators.answers import ANSWER_FIELDS, VERDICTS
from leaksieve.operators.labelling import (
    FIRST_ATTEMPT,
    REPAIR_ATTEMPT,
    pair_with_answers,
)
from leaksieve.operators.ordering import materialize_sorted_partitions
from leaksieve.taxonomy import Taxonomy

# This accuracy limits the quantile sketch's relative rank error to 0.05%.
_QUANTILE_ACCURACY = 2_000

_SLICE_KEY = ["sample_id", "attempt", "_slice"]


def response_error_rates(judged_calls: DataFrame) -> DataFrame:
    """Compute the count and share of each verdict per model and attempt, including zero counts."""
    count_exprs = ", ".join(
        f"'{verdict}', count_if(verdict = '{verdict}')" for verdict in VERDICTS
    )
    return (
        judged_calls.select("call_id", "model", "attempt", "verdict")
        .distinct()
        .groupBy("model", "attempt")
        .agg(F.expr("count(*) AS calls"), F.expr(f"map({count_exprs}) AS counts"))
        .selectExpr(
            "model", "attempt", "calls", "explode(counts) AS (verdict, answers)"
        )
        .selectExpr("* EXCEPT (calls)", "answers / calls AS share")
    )


def off_taxonomy_labels(judged_calls: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Report labels outside the taxonomy, suggesting a term when the normalised label matches one."""
    invalid_label = F.col("invented")

    def is_in_taxonomy(value: Column) -> Column:
        is_level = F.col("kind") == "level"
        return F.when(is_level, taxonomy.is_level(value)).otherwise(
            taxonomy.is_category(value)
        )

    normalised_label = F.translate(
        F.trim(invalid_label),
        string.ascii_lowercase + " ",
        string.ascii_uppercase + "_",
    )
    return (
        judged_calls.where("verdict IN ('bad_sensitivity', 'bad_category')")
        .selectExpr(
            "call_id",
            "model",
            "called_at",
            "stack(2, 'level', sensitivity, 'category', category) AS (kind, invented)",
        )
        .where(~is_in_taxonomy(invalid_label))
        .groupBy("kind", "invented")
        .agg(
            F.expr("count(DISTINCT call_id) AS answers"),
            F.expr("count(DISTINCT model) AS models"),
            F.expr("min(called_at) AS first_seen"),
        )
        .withColumn(
            "suggestion", F.when(is_in_taxonomy(normalised_label), normalised_label)
        )
    )


def repair_outcomes(samples: DataFrame, judged_calls: DataFrame) -> DataFrame:
    """Summarise repair verdicts and token costs for samples whose first answer was invalid."""
    first_verdict_window = Window.partitionBy("model", "first_verdict")
    return (
        pair_with_answers(
            samples.select("sample_id"), judged_calls.drop(*ANSWER_FIELDS)
        )
        .where("first_answer.verdict != 'valid'")
        .groupBy(
            F.expr("first_answer.model AS model"),
            F.expr("first_answer.verdict AS first_verdict"),
            F.expr("coalesce(repair_answer.verdict, 'missing') AS second_verdict"),
        )
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("sum(coalesce(repair_answer.total_tokens, 0)) AS repair_tokens"),
        )
        .withColumn(
            "share", F.col("samples") / F.sum("samples").over(first_verdict_window)
        )
    )


def token_usage(calls: DataFrame) -> DataFrame:
    """Aggregate calls and tokens per model and day, with a running token total per model."""
    tokens_used = "if(http_status = 200, coalesce(total_tokens, 0), 0)"
    cumulative_window = Window.partitionBy("model").orderBy("call_day")
    return (
        calls.select(
            "call_id", "model", "called_at", "attempt", "http_status", "total_tokens"
        )
        .distinct()
        .groupBy("model", utc_day(F.col("called_at")).alias("call_day"))
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(http_status = 200) AS answered"),
            F.expr("count_if(http_status = 429) AS rate_limited"),
            F.expr(f"sum({tokens_used}) AS tokens"),
            F.expr(
                f"sum(if(attempt = {REPAIR_ATTEMPT}, {tokens_used}, 0)) AS repair_tokens"
            ),
        )
        .withColumn("running_tokens", F.sum("tokens").over(cumulative_window))
    )


def latency_quantiles(
    samples: DataFrame, calls: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate latency and token count quantiles per model, using each sample's first answer."""
    first_answers = (
        calls.where(f"http_status = 200 AND attempt = {FIRST_ATTEMPT}")
        .groupBy("sample_id")
        .agg(F.expr("min((called_at, call_id, model, total_tokens)) AS answer"))
    )
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        samples.groupBy("sample_id")
        .agg(F.min("sent_at").alias("sent_at"))
        .join(first_answers, "sample_id")
        .withColumn(
            "wait", micros_between(F.col("sent_at"), F.col("answer.called_at")) / 1e6
        )
        .selectExpr(
            "answer.model",
            "stack(2, 'latency_seconds', wait, 'tokens', double(answer.total_tokens)) AS (metric, x)",
        )
        .where("x IS NOT NULL")
        .groupBy("model", "metric")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("x", fractions, _QUANTILE_ACCURACY).alias("estimates"),
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .selectExpr("model", "metric", "pct", "n", "estimates[place] AS estimate")
    )


def retry_outcomes(calls: DataFrame, max_tries: int = 4) -> DataFrame:
    """Sessionize the calls of each sample and attempt into requests, and report each request's outcome.

    A request ends at a non-retryable call or after ``max_tries`` calls. Calls are processed in sorted
    slices, so a retry storm for one sample is distributed across many tasks. The state that each
    slice needs from the preceding slices is computed by ``_compute_slice_offsets``.
    """
    sort_cols = ["sample_id", "attempt", "called_at", "call_id"]
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy("_row")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    sorted_calls = (
        materialize_sorted_partitions(
            calls.select(*sort_cols, "http_status").distinct(), sort_cols
        )
        # The join below infers this filter for one side; applying it to both enables exchange reuse.
        .where("sample_id IS NOT NULL AND attempt IS NOT NULL")
        .withColumn(
            "is_final",
            F.expr("coalesce(http_status != 429 AND http_status < 500, false)"),
        )
        .withColumn("place", F.row_number().over(slice_window))
        .withColumn(
            "after_final",
            F.expr("max(if(is_final, place, NULL))").over(preceding_window),
        )
    )
    prior_tries = "coalesce(place - after_final, place + coalesce(open_tries, 0)) - 1"
    requests_started = F.expr(f"count_if(({prior_tries}) % {max_tries} = 0)").over(
        slice_window
    )
    outcome = f"""
        CASE WHEN last_status = 200 THEN 'answered' WHEN is_final THEN 'refused'
             WHEN tries = {max_tries} THEN 'exhausted' ELSE 'open' END
    """
    return (
        sorted_calls.join(
            _compute_slice_offsets(sorted_calls, max_tries), _SLICE_KEY, "left"
        )
        .withColumn(
            "request_no",
            (F.expr("coalesce(requests_before, 0)") + requests_started).cast("int"),
        )
        .groupBy("sample_id", "attempt", "request_no")
        .agg(
            F.expr("int(count(*)) AS tries"),
            F.expr("min(called_at) AS started_at"),
            F.expr("max(called_at) AS ended_at"),
            F.expr(
                f"max_by(http_status, ({prior_tries}) % {max_tries}) AS last_status"
            ),
            F.expr("bool_or(is_final) AS is_final"),
        )
        .selectExpr(
            "sample_id",
            "attempt",
            "request_no",
            f"{outcome} AS outcome",
            "tries",
            "started_at",
            "ended_at",
            "last_status",
        )
    )


def _compute_slice_offsets(sorted_calls: DataFrame, max_tries: int) -> DataFrame:
    """For each slice after a sample's first, count requests already started and the open request's tries."""
    attempt_window = Window.partitionBy("sample_id", "attempt").orderBy("_slice")

    def aggregate_preceding(agg_expr: str) -> Column:
        preceding_window = attempt_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.expr(agg_expr).over(preceding_window), F.lit(0))

    requests_started = f"ceil((open_tries + leading) / {max_tries}) - ceil(open_tries / {max_tries}) + inner_starts"
    return (
        sorted_calls.groupBy(*_SLICE_KEY)
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(after_final IS NULL) AS leading"),
            F.expr("max(if(is_final, place, NULL)) AS last_final"),
            F.expr(
                f"count_if((place - after_final - 1) % {max_tries} = 0) AS inner_starts"
            ),
        )
        .withColumn("calls_before", aggregate_preceding("sum(calls)"))
        .withColumn(
            "open_tries",
            (
                F.col("calls_before")
                - aggregate_preceding("max(calls_before + last_final)")
            )
            % max_tries,
        )
        .withColumn("requests_before", aggregate_preceding(f"sum({requests_started})"))
        .where("calls_before > 0")
        .select(*_SLICE_KEY, "open_tries", "requests_before")
    )
