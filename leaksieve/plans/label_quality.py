"""Jobs that monitor the labelling model: suspect labels, format errors, retries, cost and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaksieve.functions.times import utc_week
from leaksieve.operators import call_reports, label_audits
from leaksieve.operators.labelling import REVIEW_THRESHOLD
from leaksieve.plans.labelling import LabellingInputs
from leaksieve.sources.tables import Tables, spread
from leaksieve.taxonomy import Taxonomy


def under_labelled_leaks(
    spark: SparkSession, data_dir: str, *, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Find labels whose sensitivity looks too low for the detector findings.

    These are unflagged results at the two lowest levels whose sample has findings other than addresses,
    phone numbers and unverified numbers.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    return label_audits.find_under_labelled(
        inputs.bare_results(), inputs.raw_samples(), inputs.taxonomy
    )


def rationale_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the model's rationales for sensitive values.

    Returns each accepted label whose rationale has a finding, with the rationale masked.
    """
    inputs = LabellingInputs(spark, data_dir)
    return label_audits.find_rationale_leaks(inputs.bare_results(explained=True))


def injection_audit(
    spark: SparkSession, data_dir: str, *, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Report the outcomes of prompt injection attempts.

    Lists the samples that contain the prompt's delimiters or 'ignore previous instructions'.
    ``got_through`` is true if the sample received the lowest level without being flagged.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    attempts = label_audits.find_injection_attempts(spread(inputs.raw_samples()))
    return label_audits.evaluate_injection_outcomes(
        inputs.results_of(attempts), inputs.taxonomy
    )


def sensitivity_by_channel(
    spark: SparkSession, data_dir: str, *, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Aggregate labelled samples by channel and sensitivity level.

    Returns a row for every combination of channel and level, with its labelled sample count, share of
    the channel, flagged count and mean risk.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    return label_audits.sensitivity_by_channel(inputs.bare_results(), inputs.taxonomy)


def risk_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose risk score is outside the band for their level.

    Each row shows how far the score is below or above the band, and which level's band contains it.
    Labels are not changed.
    """
    inputs = LabellingInputs(spark, data_dir)
    return label_audits.find_risk_band_violations(
        inputs.bare_results(), inputs.taxonomy
    )


def label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistently a model labels identical prompts.

    For each model and masked text that occurs more than once, reports the most frequent level, the
    samples with a different level, and the spread of risk scores. The counts also show the potential
    savings from caching prompts.
    """
    inputs = LabellingInputs(spark, data_dir)
    results = inputs.results_of(
        label_audits.with_prompt_digest(inputs.masked_samples())
    )
    return label_audits.measure_label_consistency(results, inputs.taxonomy)


def label_drift(
    spark: SparkSession, data_dir: str, *, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Measure week-over-week drift in each model's labels.

    Reports review rate, mean confidence and ``drift`` per model and week. ``drift`` is the total
    variation distance from the previous week's level distribution, or null if there is no previous week.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    results = inputs.bare_results().withColumn("week_start", utc_week(F.col("sent_at")))
    return label_audits.label_drift(results, inputs.taxonomy)


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    per_stratum: int = 20,
    seed: str = "spot:",
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Draw a stratified sample of unflagged labels for manual spot checks.

    Each (level, category) stratum contributes up to ``per_stratum`` samples, chosen by a seeded hash
    of their ids. ``weight`` is the number of results that each sampled row represents.
    """
    results = LabellingInputs(spark, data_dir, threshold).bare_results()
    return label_audits.draw_audit_sample(results, per_stratum, seed)


def taxonomy_change_impact(
    spark: SparkSession, data_dir: str, *, edited: Taxonomy
) -> DataFrame:
    """Preview the impact of a taxonomy change using the logged responses.

    Lists the samples whose outcome, level or category would change. Those that become 'failed' need a
    new model call.
    """
    inputs = LabellingInputs(spark, data_dir)
    validated_calls = inputs.judged_calls().drop("rationale")
    return label_audits.find_label_changes(
        inputs.raw_samples(), validated_calls, inputs.taxonomy, edited
    )


def response_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count response validation verdicts per model and attempt.

    Lists all five verdicts with their share. Every response is counted, whether or not it was used.
    """
    return call_reports.response_error_rates(
        LabellingInputs(spark, data_dir).judged_calls()
    )


def off_taxonomy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the predicted levels and categories that are not in the taxonomy.

    Reports each value's responses, models and first occurrence, and the term it would match after
    trimming, uppercasing and replacing spaces with underscores.
    """
    inputs = LabellingInputs(spark, data_dir)
    return call_reports.off_taxonomy_labels(inputs.judged_calls(), inputs.taxonomy)


def repair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effectiveness and token cost of repair prompts.

    Counts samples with an invalid first response by model, first verdict and second verdict. The
    second verdict is 'missing' if there is no repair response.
    """
    inputs = LabellingInputs(spark, data_dir)
    return call_reports.repair_outcomes(inputs.raw_samples(), inputs.judged_calls())


def call_retry_outcomes(
    spark: SparkSession, data_dir: str, *, max_tries: int = 4
) -> DataFrame:
    """Group the logged calls by request and report each request's outcome.

    Timeouts, 429 and 5xx are retryable. A request is 'answered' on a 200, 'refused' on any other
    non-retryable status, 'exhausted' after ``max_tries``, or still 'open'.
    """
    return call_reports.retry_outcomes(
        Tables(spark, data_dir).read("model_calls"), max_tries
    )


def token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily token usage per model.

    Counts calls, responses and rate-limited calls, and sums the responses' tokens into a daily total, a
    repair total and a running total.
    """
    return call_reports.token_usage(Tables(spark, data_dir).read("model_calls"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency and token usage percentiles for each model's first responses.

    Reports p50, p90 and p99 of the seconds between a sample being sent and its first response, and of
    that response's token count.
    """
    tables = Tables(spark, data_dir)
    return call_reports.latency_quantiles(
        tables.read("text_samples"), tables.read("model_calls")
    )
