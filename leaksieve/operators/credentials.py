"""Tracking of sensitive values by salted fingerprint. Raw values are never returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaksieve.functions.detectors import CREDENTIAL_LABELS, TOKEN
from leaksieve.functions.text import sha256
from leaksieve.functions.times import utc_week
from leaksieve.operators.components import EDGES_PER_TASK, connected_components
from leaksieve.operators.redaction import (
    DEFAULT_SALT,
    extract_candidates,
    findings,
    filter_non_blank_samples,
)
from leaksieve.operators.skew import salted_join
from leaksieve.session import checkpoint_frame

# Token prefixes that identify an issuer, more specific ones first. All other tokens are payment keys.
_ISSUER_PREFIXES = (
    "sk-ant-",
    "sk-proj-",
    "sk-",
    "github_pat_",
    "gh",
    "AKIA",
    "AIza",
    "xox",
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# This many counters per candidate item keeps the count error well below the frequency threshold.
_SKETCH_GROUPS = 1024
_COUNTERS_PER_FREQUENT_ITEM = 20


def extract_findings(
    samples: DataFrame, *passthrough_cols: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Return one row per redaction in each distinct sample, with the sample's ``passthrough_cols``."""
    return findings(
        filter_non_blank_samples(samples).select(
            "sample_id", *passthrough_cols, "text"
        ),
        salt=salt,
    ).distinct()


def find_exposures(samples: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """Return each detected credential with its sample, sender, channel and time, without deduplicating."""
    context_cols = ["sample_id", "sender_id", "channel", "sent_at"]
    texts = filter_non_blank_samples(samples).select(*context_cols, "text")
    return findings(texts, salt=salt, labels=CREDENTIAL_LABELS).select(
        "label", "fingerprint", *context_cols
    )


def count_tokens_by_issuer(samples: DataFrame) -> DataFrame:
    """Count service tokens by issuer, scanning unmasked text to include tokens that follow 'api_key='."""
    prefix = F.regexp_substr(
        F.col("value"), F.lit(rf"\A({'|'.join(_ISSUER_PREFIXES)})")
    )
    tokens = extract_candidates(
        samples.select("sample_id", "sender_id", "sent_at", "text"), TOKEN
    ).withColumns(
        {
            "family": F.coalesce(prefix, F.lit("payment")),
            "value": sha256(F.col("value")),
        }
    )
    return (
        tokens.distinct()
        .groupBy("family")
        .agg(
            F.expr("count(*) AS hits"),
            F.expr("count(DISTINCT value) AS tokens"),
            F.expr("count(DISTINCT sample_id) AS samples"),
            F.expr("count(DISTINCT sender_id) AS senders"),
            F.expr("min(sent_at) AS first_seen"),
            F.expr("max(sent_at) AS last_seen"),
        )
    )


def find_reused_secrets(exposures: DataFrame) -> DataFrame:
    """Return usage statistics for credentials from ``find_exposures`` that appear in multiple samples."""
    return (
        exposures.groupBy("fingerprint", "label")
        .agg(
            F.expr("count(DISTINCT sample_id) AS samples"),
            F.expr("count(DISTINCT sender_id) AS senders"),
            F.expr("count(DISTINCT channel) AS channels"),
            F.expr("min(sent_at) AS first_seen"),
            F.expr("max(sent_at) AS last_seen"),
            F.expr("min((sent_at, sample_id)).sample_id AS first_sample_id"),
        )
        .where("samples > 1")
        .selectExpr("label", "* EXCEPT (label)")
    )


def find_sharing_groups(
    exposures: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group the senders from ``find_exposures`` into connected components based on shared credentials.

    Each sender is linked only to the lowest sender ID for that credential, so a credential shared by
    a million senders produces a million edges rather than half a trillion.
    """
    sender_credentials = checkpoint_frame(
        exposures.where("sender_id IS NOT NULL")
        .selectExpr("sender_id", "unhex(fingerprint) AS fingerprint")
        .distinct()
    )
    owners = sender_credentials.groupBy("fingerprint").agg(
        F.min("sender_id").alias("owner")
    )
    edges = checkpoint_frame(
        salted_join(sender_credentials, owners, ["fingerprint"], ["sender_id"])
        .groupBy("sender_id", "owner")
        .count()
    )
    components = connected_components(
        edges.selectExpr("sender_id AS a", "owner AS b"), edges_per_task
    )
    senders = checkpoint_frame(
        edges.groupBy("sender_id")
        .agg(
            F.expr("sum(count) AS own_credentials"),
            F.expr("sum(if(owner = sender_id, count, 0)) AS owned"),
        )
        .join(components.withColumnRenamed("node", "sender_id"), "sender_id", "left")
        .withColumn("component", F.coalesce("component", "sender_id"))
    )
    groups = senders.groupBy("component").agg(
        F.expr("min(sender_id) AS group_id"),
        F.expr("count(*) AS group_senders"),
        F.expr("sum(owned) AS group_credentials"),
    )
    return salted_join(senders, groups, ["component"], ["sender_id"]).select(
        "sender_id", "group_id", "group_senders", "own_credentials", "group_credentials"
    )


def estimate_distinct_values_by_week(findings_df: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct value counts per label using HyperLogLog sketches."""
    cumulative_window = Window.partitionBy("label").orderBy("week_start")
    return (
        findings_df.groupBy("label", utc_week(F.col("sent_at")).alias("week_start"))
        .agg(
            F.count("*").alias("findings"),
            F.hll_sketch_agg("fingerprint", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .select(
            "label",
            "week_start",
            "findings",
            F.hll_sketch_estimate("sketch").alias("distinct_values"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("distinct_so_far"),
        )
    )


def find_frequent_values(findings_df: DataFrame, share: float = 0.005) -> DataFrame:
    """Find heavy hitters: all values with at least ``share`` of the findings, and none below ``share / 2``.

    Each task builds a fixed-size frequent-items sketch. The sketches are first merged in 1,024 groups,
    so that no single task has to merge them all.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must be between 0.0001 and 1, got {share}")
    top_k = int(2 / share)
    num_counters = top_k * _COUNTERS_PER_FREQUENT_ITEM
    groups = findings_df.withColumn(
        "group", F.spark_partition_id() % _SKETCH_GROUPS
    ).groupBy("group")
    sketch_expr = f"approx_top_k_accumulate(concat(label, ' ', fingerprint), {num_counters}) AS sketch"
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k}) AS frequent"
    return (
        groups.agg(F.expr("count(*) AS findings"), F.expr(sketch_expr))
        .groupBy(F.lit("all"))
        .agg(F.expr("sum(findings) AS all_findings"), F.expr(top_k_expr))
        .selectExpr("all_findings", "inline(frequent)")
        .where(F.col("count") >= F.col("all_findings") * (0.75 * share))
        .selectExpr(
            "substring_index(item, ' ', 1) AS label",
            "substring_index(item, ' ', -1) AS fingerprint",
            "count AS est_findings",
            "all_findings",
        )
    )
