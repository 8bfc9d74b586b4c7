"""Reports on sensitive data leaks by label, source and sender.

Arguments named ``masked`` come from ``redaction.redact`` or ``mask_samples``. Samples may be
delivered more than once; every report counts them once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leaksieve.functions.detectors import CREDENTIAL_LABELS, LABELS
from leaksieve.functions.times import utc_day
from leaksieve.operators.columns import quoted
from leaksieve.operators.copies import once_per_sample
from leaksieve.operators.ordering import top_per_group
from leaksieve.operators.redaction import count_redactions, redact


def count_findings_by_label(masked: DataFrame, *columns: str) -> DataFrame:
    """Return one row per sample and detected label, with the given ``columns``, ``label`` and ``findings``."""
    leaking_samples = once_per_sample(
        masked.where("total > 0").select("sample_id", *columns, "found")
    )
    return leaking_samples.selectExpr(*columns, "explode(found) AS (label, findings)")


def aggregate_leak_totals(
    masked: DataFrame, group_cols: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """Count findings and affected documents per group and label, with those documents' share of the group."""
    per_label = F.expr(f"array({_label_aggregates_expr()}) AS per_label")
    return (
        masked.groupBy(*group_cols)
        .agg(F.count("*").alias("all_docs"), per_label)
        .selectExpr(*group_cols, "all_docs", "inline(per_label)")
        .where("docs > 0")
        .selectExpr(
            *group_cols, "label", "findings", "docs", "docs / all_docs AS doc_share"
        )
    )


def scan_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every string column in ``tables``: value count, values with findings, and most frequent label."""
    string_cols = {
        table: [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        for table, df in tables.items()
    }
    if not any(string_cols.values()):
        raise ValueError("the tables have no string column")
    unpivoted_dfs = [
        _cells(tables[table], table, columns)
        for table, columns in string_cols.items()
        if columns
    ]
    top_label = "array_min(transform(filter(per_label, x -> x.docs > 0), x -> (-x.findings, x.label)))"
    return (
        redact(reduce(DataFrame.unionByName, unpivoted_dfs))
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("count(redacted) AS n_values"),
            F.expr("count_if(total > 0) AS flagged"),
            F.expr("sum(total) AS findings"),
            F.expr(f"array({_label_aggregates_expr()}) AS per_label"),
        )
        .selectExpr("* EXCEPT (per_label)", f"{top_label}.label AS top_label")
    )


def top_leaking_senders(masked: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` senders with the most findings in each channel."""
    per_sample = masked.where("sender_id IS NOT NULL").select(
        "sample_id",
        "channel",
        "sender_id",
        "total",
        count_redactions(CREDENTIAL_LABELS).alias("credentials"),
    )
    sender_totals = (
        per_sample.distinct()
        .groupBy("channel", "sender_id")
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("count_if(total > 0) AS leaking_samples"),
            F.expr("sum(total) AS findings"),
            F.expr("sum(credentials) AS credentials"),
        )
        .where("findings > 0")
    )
    ranked = top_per_group(
        sender_totals, ["channel"], [F.desc("findings"), "sender_id"], top_n
    )
    return ranked.selectExpr("channel", "pos", "* EXCEPT (channel, pos)")


def compute_daily_trend(
    masked: DataFrame, days: int = 7, spike_factor: int = 2
) -> DataFrame:
    """Count findings per label and day, and flag spikes against the mean of the preceding ``days`` days."""
    trailing_window = (
        Window.partitionBy("label")
        .orderBy(F.unix_date("sent_day"))
        .rangeBetween(-days, -1)
    )
    return (
        count_findings_by_label(masked, "sent_at")
        .groupBy("label", utc_day(F.col("sent_at")).alias("sent_day"))
        .agg(F.sum("findings").alias("findings"), F.count("*").alias("samples"))
        .withColumn(
            "prior", F.coalesce(F.sum("findings").over(trailing_window), F.lit(0))
        )
        .selectExpr(
            "* EXCEPT (prior)",
            f"prior / {days} AS prior_mean",
            f"prior > 0 AND findings * {days} > prior * {spike_factor} AS spike",
        )
    )


def compute_label_cooccurrence(masked: DataFrame) -> DataFrame:
    """Count the samples in which each pair of labels co-occurs, and compute the lift.

    Samples are pre-aggregated by label set. There are at most 2^13 such sets, so pairs are
    generated from a table whose size is bounded regardless of the input.
    """
    label_sets = masked.selectExpr("sample_id", "map_keys(found) AS labels").distinct()
    pairs_expr = ", ".join(
        f"('{a}' AS label_a, '{b}' AS label_b)" for a, b in combinations(LABELS, 2)
    )
    has_a = "array_contains(labels, label_a)"
    has_b = "array_contains(labels, label_b)"
    return (
        label_sets.groupBy("labels")
        .count()
        .selectExpr("*", f"inline(array({pairs_expr}))")
        .groupBy("label_a", "label_b")
        .agg(
            F.expr(f"sum(if({has_a} AND {has_b}, count, 0)) AS samples_both"),
            F.expr(f"sum(if({has_a}, count, 0)) AS samples_a"),
            F.expr(f"sum(if({has_b}, count, 0)) AS samples_b"),
            F.expr("sum(count) AS samples"),
        )
        .where("samples_both > 0")
        .selectExpr(
            "* EXCEPT (samples)",
            "double(samples_both) * samples / (double(samples_a) * samples_b) AS lift",
        )
    )


def _label_aggregates_expr() -> str:
    """Build SQL for one struct of aggregates per label, so totals and shares need only a single pass."""
    return ", ".join(
        f"('{label}' AS label, sum(found['{label}']) AS findings, count(found['{label}']) AS docs)"
        for label in LABELS
    )


def _cells(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Unpivot ``columns`` to one row per value, adding a null per column so empty tables are still reported."""
    values = df.select(*map(quoted, columns))
    null_row = df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(None) for _ in columns)
    )
    cell_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(quoted(name)).cast("string").alias("text"),
        )
        for name in columns
    )
    return values.union(null_row).select(
        F.lit(table).alias("table_name"), F.inline(F.array(*cell_structs))
    )
