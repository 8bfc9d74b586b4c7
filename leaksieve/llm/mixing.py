"""Mixing sources to target weights, with a cap on the number of epochs per source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaksieve.llm.frames import pack_with_key, stored, unpack_rows, workspace
from leaksieve.operators.skew import broadcast_or_salted_join


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how often each document appears in the mix, adding ``size, source_size, target, copies``.

    ``budget`` times the total word count of ``docs`` is allocated across sources using the ``source,
    weight`` table; see ``allocate_budget``. Each document is included once per full epoch in its source's
    ``target``. The remaining partial epoch is filled with documents in a pseudorandom order set by
    ``seed``, so a source misses its target by at most half a document. The result is deterministic
    regardless of input partitioning.

    Null is treated as a regular source. Multiple weights for a source are summed; sources with a missing
    or non-positive weight get no allocation. Null or blank texts have size 0 and are never sampled, and
    long texts are never truncated. Duplicate rows are sampled individually.
    """
    if budget < 0 or max_epochs < 1 or max_epochs != int(max_epochs):
        raise ValueError(
            "budget must not be negative, and max_epochs must be a whole number from 1"
        )
    packed = pack_with_key(docs)
    # Wrap the source in a struct to make the join key null-safe.
    key_sql = "named_struct('source', {}) AS origin"
    source_weights = weights.groupBy(F.expr(key_sql.format("source"))).agg(
        F.sum("weight").alias("weight")
    )
    with workspace(docs.sparkSession) as store:
        sizes = store(
            packed.select(
                "key",
                F.expr(key_sql.format("row.source")),
                word_count("row.text").alias("size"),
            )
        )
        totals = sizes.groupBy("origin").agg(
            F.expr("sum(size) source_size"), F.expr("ceil(sqrt(count(*))) bins")
        )
        targets = allocate_budget(
            store(totals.join(source_weights, "origin", "left")), budget, max_epochs
        )
        copy_counts = stored(
            _sample_copies(
                broadcast_or_salted_join(sizes, targets, ["origin"], ["key"]), seed
            )
        )
    columns = {
        name: F.col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unpack_rows(packed.join(copy_counts.hint("shuffle_hash"), "key"), **columns)


def repeat_documents(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, with a 1-based ``epoch``."""
    return mix_plan.where("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(1, copies))")
    )


def allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to materialized ``source_size, weight`` rows using the water-filling algorithm.

    Targets are proportional to the weights and sum to ``budget`` times the total size. Each source is
    capped at ``max_epochs`` times its size, and the excess is redistributed among the others until none
    exceeds its cap. If every source is capped, the mix is smaller than the budget. Each iteration is a
    single aggregation, so this scales to any number of sources.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * scale)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget * total_size - capped_size) / uncapped_weight)
            <= scale
        ):
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * scale)
            )
        scale = next_scale


def _sample_copies(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Compute ``copies``, hashing each source's n documents into sqrt(n) bins of about sqrt(n) to limit skew."""
    binned = doc_sizes.selectExpr("*", f"xxhash64({seed}L, key) AS lot").selectExpr(
        "*", "pmod(lot, bins) AS bin"
    )
    bin_sizes = binned.groupBy("origin", "bin").agg(F.sum("size").alias("size"))
    bin_offset = F.sum("size").over(
        Window.partitionBy("origin").orderBy("bin")
    ) - F.col("size")
    running_size = F.sum("size").over(
        Window.partitionBy("origin", "bin").orderBy("lot", "key")
    )
    return (
        binned.join(
            bin_sizes.select("origin", "bin", bin_offset.alias("before")),
            ["origin", "bin"],
        )
        .withColumn("middle", F.col("before") + running_size - F.col("size") / 2)
        .selectExpr("*", "floor(try_divide(target, source_size)) AS epochs")
        .selectExpr(
            "key",
            "size",
            "source_size",
            "target",
            "if(size = 0, 0, int(epochs) + int(middle < target - epochs * source_size)) AS copies",
        )
    )
