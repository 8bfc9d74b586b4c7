"""Quality checks on final labels. Arguments named ``results`` come from ``labelling.classify``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaksieve.functions.detectors import LOW_SEVERITY_LABELS, HIGH_SEVERITY_LABELS
from leaksieve.functions.text import normalise, sha256
from leaksieve.operators.answers import validate_taxonomy_terms
from leaksieve.operators.copies import with_text
from leaksieve.operators.labelling import (
    accepted,
    resolve_labels,
    filter_labelled,
    pair_with_answers,
)
from leaksieve.operators.ordering import top_per_group
from leaksieve.operators.prompts import CLOSING_TAG, OPENING_TAG
from leaksieve.operators.redaction import count_redactions, redact, with_redactions
from leaksieve.taxonomy import Level, Taxonomy

_DELIMITER = f"(?i){OPENING_TAG}|{CLOSING_TAG}"
_OVERRIDE = r"(?i)ignore\p{IsWhite_Space}+previous\p{IsWhite_Space}+instructions"


def find_under_labelled(
    results: DataFrame, samples: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Find unflagged results at the two lowest levels whose sample contains a credential or identity number."""
    low_sensitivity = results.where(
        ~F.col("needs_review") & F.col("sensitivity").isin(taxonomy.level_names[:2])
    )
    severe_labels = F.array_except(
        F.map_keys("found"), F.lit(list(LOW_SEVERITY_LABELS))
    )
    return (
        redact(
            with_text(
                low_sensitivity.select(
                    "sample_id", "model", "sensitivity", "confidence"
                ),
                samples,
            )
        )
        .select(
            "sample_id",
            "model",
            "sensitivity",
            "confidence",
            count_redactions(HIGH_SEVERITY_LABELS).alias("severe_findings"),
            F.array_join(F.sort_array(severe_labels), ",").alias("severe_labels"),
        )
        .where("severe_findings > 0")
    )


def find_rationale_leaks(results: DataFrame) -> DataFrame:
    """Return the rationales that contain sensitive values, with those values masked."""
    masked = redact(
        accepted(results).select("sample_id", "model", "rationale"), "rationale"
    )
    return with_redactions(masked.where("total > 0")).selectExpr(
        "sample_id", "model", "redacted AS safe_rationale", "redactions", "total"
    )


def find_injection_attempts(samples: DataFrame) -> DataFrame:
    """Find samples whose masked text contains a prompt delimiter or an instruction override.

    Masking cannot introduce these patterns, so only samples that already match are masked and rechecked.
    """
    candidates = samples.where(
        normalise(F.col("text")).rlike(f"{_DELIMITER}|{_OVERRIDE}")
    )
    masked_text = F.col("redacted")
    return (
        redact(candidates)
        .select(
            "sample_id",
            masked_text.rlike(_DELIMITER).alias("has_delimiter"),
            masked_text.rlike(_OVERRIDE).alias("has_override"),
        )
        .where("has_delimiter OR has_override")
    )


def evaluate_injection_outcomes(results: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Report whether each classified ``find_injection_attempts`` sample got the lowest level unflagged."""
    injection_succeeded = (F.col("sensitivity") == taxonomy.lowest) & ~F.col(
        "needs_review"
    )
    return results.select(
        "sample_id",
        "has_delimiter",
        "has_override",
        "outcome",
        "model",
        "sensitivity",
        F.coalesce(injection_succeeded, F.lit(False)).alias("got_through"),
    )


def sensitivity_by_channel(results: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Aggregate results per channel and level, including zero-count rows for levels with no samples."""
    rank = taxonomy.rank(F.col("sensitivity")).cast("int")
    level_stats = (
        filter_labelled(results)
        .groupBy("channel", rank.alias("level_rank"))
        .agg(
            F.expr(
                "(count(*) AS n, count_if(needs_review) AS flagged, avg(risk_score) AS risk) AS sums"
            )
        )
    )
    return (
        level_stats.groupBy("channel")
        .agg(
            F.expr("sum(sums.n) AS in_channel"),
            F.expr("map_from_entries(collect_list((level_rank, sums))) AS by_rank"),
        )
        .select(
            "*", F.posexplode(F.lit(taxonomy.level_names)).alias("place", "sensitivity")
        )
        .withColumn("sums", F.expr("by_rank[place + 1]"))
        .selectExpr(
            "channel",
            "sensitivity",
            "place + 1 AS level_rank",
            "coalesce(sums.n, 0) AS samples",
            "coalesce(sums.flagged, 0) AS needs_review",
            "coalesce(sums.n, 0) / in_channel AS share",
            "sums.risk AS mean_risk",
        )
    )


def find_risk_band_violations(results: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Find accepted labels whose risk score is outside their level's band, with the level it implies."""
    risk_score = F.col("risk_score").cast("bigint")
    distances = F.array(
        *(_distance_to_band(risk_score, level) for level in taxonomy.levels)
    )
    highest_match_pos = F.array_position(F.reverse("distances"), 0).cast("int")
    return (
        accepted(results)
        .withColumn("distances", distances)
        .select(
            "sample_id",
            "model",
            "sensitivity",
            "risk_score",
            F.element_at(
                "distances", taxonomy.rank(F.col("sensitivity")).cast("int")
            ).alias("distance"),
            F.get(F.lit(taxonomy.level_names[::-1]), highest_match_pos - 1).alias(
                "implied_level"
            ),
        )
        .where("distance != 0")
    )


def with_prompt_digest(masked: DataFrame) -> DataFrame:
    """Replace the masked text with its hash, ``prompt_digest``. Equal digests mean identical prompts."""
    return masked.withColumn("prompt_digest", sha256(F.col("redacted"))).drop(
        "redacted"
    )


def measure_label_consistency(results: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Measure how consistently each model labels identical prompts. Apply ``with_prompt_digest`` first."""
    return (
        accepted(results)
        .groupBy("model", "prompt_digest", "sensitivity")
        .agg(
            F.expr("count(*) AS votes"),
            F.expr("min(risk_score) AS low"),
            F.expr("max(risk_score) AS high"),
        )
        .withColumn("level_rank", taxonomy.rank(F.col("sensitivity")))
        .groupBy("prompt_digest", "model")
        .agg(
            F.expr("sum(votes) AS samples"),
            F.expr("int(count(*)) AS n_levels"),
            F.expr("max_by(sensitivity, (votes, level_rank)) AS usual_level"),
            F.expr("sum(votes) - max(votes) AS dissenting"),
            F.expr("max(high) - min(low) AS risk_spread"),
        )
        .where("samples > 1")
        .selectExpr("model", "* EXCEPT (model)")
    )


def label_drift(results: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compute review rate, mean confidence and label drift per model and week.

    Drift is the total variation distance from the previous week's distribution of levels.
    """
    level_shares = (
        F.avg((F.col("sensitivity") == level).cast("int"))
        for level in taxonomy.level_names
    )
    previous_week_window = (
        Window.partitionBy("model")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    l1_distance = "aggregate(zip_with(mix, mix_before, (a, b) -> abs(a - b)), 0D, (sum, x) -> sum + x)"
    return (
        filter_labelled(results)
        .groupBy("model", "week_start")
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("avg(int(needs_review)) AS review_rate"),
            F.expr("avg(confidence) AS mean_confidence"),
            F.array(*level_shares).alias("mix"),
        )
        .withColumn("mix_before", F.first("mix").over(previous_week_window))
        .selectExpr("* EXCEPT (mix, mix_before)", f"{l1_distance} / 2 AS drift")
    )


def draw_audit_sample(
    results: DataFrame, per_stratum: int = 20, seed: str = "spot:"
) -> DataFrame:
    """Draw a deterministic sample of unflagged results, stratified by level and category, with sampling weights."""
    stratum_cols = ["sensitivity", "category"]
    unflagged = results.where("NOT needs_review").select("sample_id", *stratum_cols)
    sort_key = sha256(F.col("sample_id").cast("string"), seed)
    stratum_sizes = unflagged.groupBy(*stratum_cols).agg(
        F.count("sample_id").alias("stratum_size")
    )
    return (
        top_per_group(unflagged, stratum_cols, [sort_key], per_stratum)
        .join(stratum_sizes, stratum_cols)
        .selectExpr(
            "sample_id",
            *stratum_cols,
            "pos",
            "stratum_size",
            f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
        )
    )


def find_label_changes(
    samples: DataFrame, judged_calls: DataFrame, old: Taxonomy, new: Taxonomy
) -> DataFrame:
    """Find samples whose outcome, level or category differs between two taxonomies.

    Answer selection does not depend on the taxonomy, so answers are parsed and selected only once.
    """
    compare_cols = ("outcome", "sensitivity", "category")
    answer_cols = ("first_answer", "repair_answer")
    paired = pair_with_answers(samples.select("sample_id"), judged_calls)
    paired = paired.withColumn("answers", F.struct(*answer_cols))
    for prefix, taxonomy in (("old", old), ("new", new)):
        revalidated = paired.withColumns(
            {
                name: _revalidate_answer(f"answers.{name}", taxonomy)
                for name in answer_cols
            }
        )
        paired = resolve_labels(revalidated, taxonomy).withColumnsRenamed(
            {n: f"{prefix}_{n}" for n in compare_cols}
        )
    has_changed = " OR ".join(
        f"old_{name} IS DISTINCT FROM new_{name}" for name in compare_cols
    )
    output_cols = (
        f"{prefix}_{name}" for prefix in ("old", "new") for name in compare_cols
    )
    return paired.select("sample_id", *output_cols).where(has_changed)


def _revalidate_answer(answer_col: str, taxonomy: Taxonomy) -> Column:
    answer = F.col(answer_col)
    verdict = validate_taxonomy_terms(
        answer["sensitivity"], answer["category"], taxonomy
    )
    matches_schema = answer["sensitivity"].isNotNull()
    return F.when(matches_schema, answer.withField("verdict", verdict)).otherwise(
        answer
    )


def _distance_to_band(risk_score: Column, level: Level) -> Column:
    low = F.lit(level.risk_lo).cast("int")
    high = F.lit(level.risk_hi).cast("int")
    return (
        F.when(risk_score < low, risk_score - low)
        .when(risk_score > high, risk_score - high)
        .otherwise(0)
    )
