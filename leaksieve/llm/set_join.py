"""An exact Jaccard self-join that finds the word sets that are similar to an earlier set.

The prefix, length and positional filters come from Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008). Longer prefixes follow Wang et al., "Can We Beat the Prefix
Filtering?" (2012), and the bitmap filter follows Sandes et al. (2020). The filters have no false negatives,
and every candidate pair is verified against the actual words. All steps use built-in Spark functions.

The ``key, line`` columns identify each set and define the order of the sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaksieve.llm.frames import Store
from leaksieve.operators.columns import evaluate_once
from leaksieve.operators.skew import prefilter_by_keys
from leaksieve.session import cached, get_shuffle_partitions, temporarily

# Words are counted in a fixed number of hash slots, so the frequency table takes 4 MB at any scale.
_SLOT_BITS = 20
FREQUENCY_SLOTS = 2**_SLOT_BITS
BUCKET_ROWS = 1024

# Only the largest buckets are split. Any other bucket holds at most 1/100,000 of all entries.
_MAX_SPLIT_BUCKETS = 100_000
_LEVELS_PER_DOUBLING = 2
_CODE_BITS = 25
# Sets with more tokens than this use a 128-bit bitmap instead of a 64-bit one.
_NARROW_BITMAP_TOKENS = 56
_LAMBDA_SUBQUERIES_CONF = (
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions"
)
_VECTORIZED_AGG_CONF = "spark.sql.codegen.aggregate.map.vectorized.enable"
_AGG_CAPACITY_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_CACHE_COMPRESSION_CONF = "spark.sql.inMemoryColumnarStorage.compressed"
_ID_COLUMNS = ["key", "line"]
_SKETCH_COLUMNS = [*_ID_COLUMNS, "size", "reach", "bits", "odd_bits"]
_Y_IS_EARLIER = "(y.key < x.key OR y.key = x.key AND y.line < x.line)"


def compute_frequency_levels(sets: DataFrame, store: Store) -> Column:
    """Return an array with one log-scaled frequency level per hash slot, counting the ``codes`` of all sets.

    Levels are left-shifted past the code bits. Hash collisions overestimate word frequencies. This adds
    candidates but does not affect the result, since the join is exact under any word ordering.
    """
    spark = sets.sparkSession
    # Every task shuffles a partial count for nearly every slot, so keep the task count low.
    codes = sets.coalesce(spark.sparkContext.defaultParallelism).selectExpr(
        "explode(codes) AS code"
    )
    # These settings let each task aggregate all slots in an array-backed hash map.
    with temporarily(spark, _VECTORIZED_AGG_CONF, "true"), temporarily(
        spark, _AGG_CAPACITY_BITS_CONF, _SLOT_BITS
    ):
        slot_counts = store(
            codes.groupBy(F.expr(f"code & {FREQUENCY_SLOTS - 1} AS slot")).count()
        )
    level_expr = f"shiftleft(int(least(ceil({_LEVELS_PER_DOUBLING} * log2(nvl(count, 1))), 63)), {_CODE_BITS})"
    return store(
        spark.range(FREQUENCY_SLOTS)
        .selectExpr("int(id) AS slot")
        .join(slot_counts, "slot", "left")
        .groupBy(F.expr("slot div 8192 AS page"))
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(slot, {level_expr} AS level))).level AS levels"
            )
        )
        .selectExpr(
            "flatten(sort_array(collect_list(struct(page, levels))).levels) AS levels"
        )
    ).scalar()


def sort_tokens_by_frequency(codes: Column, levels: Column) -> Column:
    """Pack each code with its level from ``compute_frequency_levels`` in the high bits, and sort rarest first."""

    def to_token(code: Column) -> Column:
        level = F.get(levels, code.bitwiseAND(FREQUENCY_SLOTS - 1))
        # Spark sorts an array much faster if its elements are non-nullable.
        return F.coalesce(level.bitwiseOR(code.bitwiseAND(2**_CODE_BITS - 1)), F.lit(0))

    return F.sort_array(F.transform(codes, to_token))


def with_bitmaps(sets: DataFrame) -> DataFrame:
    """Add XOR bitmaps: ``bits`` over all ``codes`` and, for large sets, ``odd_bits`` over those with bit 6 set."""
    odd_bits = "aggregate(codes, 0L, (bits, c) -> if((c & 64) = 0, bits, bits ^ shiftleft(1L, c)))"
    return sets.selectExpr(
        "*",
        "aggregate(codes, 0L, (bits, c) -> bits ^ shiftleft(1L, c)) AS bits",
        f"if(size(codes) > {_NARROW_BITMAP_TOKENS}, {odd_bits}, 0L) AS odd_bits",
    )


@dataclass(frozen=True)
class SetSimilarityJoin:
    """A similarity self-join on the ``words`` of the ``content`` column, for a Jaccard ``threshold`` above 0.5.

    Empty words are ignored. Buckets with more than ``bucket_rows`` entries are split.
    """

    words: Callable[[str], Column]
    threshold: Fraction
    store: Store
    bucket_rows: int = BUCKET_ROWS

    def distinct_sets(self, df: DataFrame) -> DataFrame:
        """Build sketches of ``key, line, content`` rows, keeping the first row per non-empty word sequence.

        A token is a short word hash with its frequency level in the high bits, so rare words sort first.
        Colliding tokens are all kept, which can only add candidates. A sketch holds the set's ``size``, its
        ``prefix`` and a 64-bit bitmap ``bits``. Each token flips one bit; half also flip a bit in ``odd_bits``.
        """
        spark, encoded = df.sparkSession, self._coded(df)
        with (
            temporarily(spark, _CACHE_COMPRESSION_CONF, "false"),
            cached(encoded),
            temporarily(spark, _LAMBDA_SUBQUERIES_CONF, "true"),
        ):
            tokens = sort_tokens_by_frequency(
                F.col("codes"), compute_frequency_levels(encoded, self.store)
            )
            prefix = F.slice(
                tokens, 1, F.expr(f"int({self._may_lack('size(codes)')}) + 2")
            )
            row_number = F.row_number().over(
                Window.partitionBy("digest_a", "digest_b").orderBy(*_ID_COLUMNS)
            )
            return self.store(
                encoded.where("size(codes) > 0")
                .withColumns({"size": F.size("codes"), "prefix": prefix})
                .withColumn("copy", row_number)
                .where("copy = 1")
                .select(*_ID_COLUMNS, "size", "bits", "odd_bits", "prefix")
            )

    def later_matches(
        self, sketches: DataFrame, fetch_content: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``key, line`` for each set from ``distinct_sets`` that is similar to an earlier one.

        ``fetch_content`` returns ``key, line, content`` for the few sets that need verification. Each is
        first checked against a few likely candidates, which resolves nearly all members of a near-duplicate
        cluster in linear time. Only the unmatched sets are compared with their entire buckets.
        """
        entries = self._with_possible_partner(self._entries(sketches))
        contents = self.store(fetch_content(entries.select(*_ID_COLUMNS)))
        matched = self.store(self._verified(self._likely_pairs(entries), contents))
        remaining_pairs = self._all_pairs(
            entries.join(matched, _ID_COLUMNS, "left_anti"), entries
        )
        return matched.unionByName(self._verified(remaining_pairs, contents))

    def _coded(self, df: DataFrame) -> DataFrame:
        """Compute the frequency-independent columns: bitmaps, a digest of the words, and short hashes as ``codes``."""
        hashes = F.transform(self.words("content"), lambda word: F.xxhash64(word))
        hashes = F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))
        digests = ["xxhash64(1, hashes) AS digest_a", "xxhash64(2, hashes) AS digest_b"]
        # With ANSI overflow checks off, the cast truncates to the low bits much faster than a lambda would.
        with temporarily(df.sparkSession, "spark.sql.ansi.enabled", "false"):
            codes = "CAST(hashes AS array<int>) AS codes"
            encoded = df.select(*_ID_COLUMNS, hashes.alias("hashes")).selectExpr(
                *_ID_COLUMNS, *digests, codes
            )
        return with_bitmaps(encoded)

    def _may_lack(self, size_expr: str) -> str:
        """Return SQL for the maximum number of a set's ``size_expr`` tokens that can be missing from a similar set."""
        numer, denom = self.threshold.as_integer_ratio()
        return f"({size_expr} * {denom - numer}L div {denom})"

    def _entries(self, sketches: DataFrame) -> DataFrame:
        """Apply the prefix filter, emitting one row per bucket in which a set could have a match.

        The join key for two sets is their first shared token. If that token is frequent and both sets are
        small, their first two shared tokens are used, which keeps buckets small as the corpus grows.
        ``reach`` is the upper bound on the overlap for a match on that key.
        """
        numer, denom = self.threshold.as_integer_ratio()
        max_pair_key_set_size = 128
        frequent_level = int(_LEVELS_PER_DOUBLING * math.log2(self.bucket_rows))
        max_missing = self._may_lack("size")
        needs_single_key = f"size * {denom}L > {max_pair_key_set_size * numer}"
        needs_pair_key = f"frequent AND size <= {max_pair_key_set_size}"
        offsets = f"if({needs_pair_key}, sequence(if({needs_single_key}, 0, 1), size(prefix) - 1 - i), array(0))"
        return (
            sketches.where("size > 1")
            .selectExpr(
                "*",
                f"posexplode(slice(prefix, 1, int({max_missing}) + 1)) AS (i, token)",
            )
            .selectExpr(
                "*", f"shiftright(token, {_CODE_BITS}) > {frequent_level} AS frequent"
            )
            .selectExpr("*", f"explode({offsets}) AS step")
            .selectExpr(
                "*", "if(step = 0, token, xxhash64(token, prefix[i + step])) AS bucket"
            )
            .selectExpr("*", "size - i - greatest(step - 1, 0) AS reach")
            .select("bucket", "frequent", *_SKETCH_COLUMNS)
        )

    def _is_indexed(self) -> Column:
        """Check whether an entry is in the shorter indexing prefix, which suffices for the smaller set of a pair."""
        numer, denom = self.threshold.as_integer_ratio()
        return F.expr(f"reach * {numer + denom}L >= size * {2 * numer}L")

    def _may_match(self) -> Column:
        """Build the bitmap, length and positional filters for entries ``x`` and ``y``, most selective first."""
        numer, denom = self.threshold.as_integer_ratio()
        within_bound = f"* {numer + denom}L <= (x.size + y.size) * {denom - numer}L"
        odd_xor = "x.odd_bits ^ y.odd_bits"
        return F.expr(
            f"""bit_count(x.bits ^ y.bits) {within_bound}
            AND least(x.size, y.size) * {denom}L >= greatest(x.size, y.size) * {numer}L
            AND least(x.reach, y.reach) * {numer + denom}L >= (x.size + y.size) * {numer}L
            AND (least(x.size, y.size) <= {_NARROW_BITMAP_TOKENS}
                OR (bit_count({odd_xor}) + bit_count({odd_xor} ^ x.bits ^ y.bits)) {within_bound})"""
        )

    def _with_possible_partner(self, entries: DataFrame) -> DataFrame:
        """Return the entries that may have a match, with a salt ``part`` and their bucket's salt count ``parts``.

        Semi-joins stop at the first candidate match, so they emit no pairs. Skewed buckets bypass the
        semi-joins: all their entries are kept and salted across several parts. The result is materialised.
        It contains a few duplicates, which cost less than a shuffle to remove them.
        """
        bucket_sizes = (
            entries.where("frequent")
            .groupBy("bucket")
            .count()
            .where(f"count > {self.bucket_rows}")
        )
        largest_buckets = bucket_sizes.orderBy(F.desc("count"), "bucket").limit(
            _MAX_SPLIT_BUCKETS
        )
        parts_expr = f"int(ceil(count / {self.bucket_rows})) AS parts"
        skewed = F.broadcast(
            self.store(largest_buckets.selectExpr("bucket", parts_expr))
        )
        unskewed = entries.drop("frequent").join(skewed, "bucket", "left_anti")
        join_cond = (
            F.expr("x.bucket = y.bucket")
            & self._may_match()
            & F.expr("x.key != y.key OR x.line != y.line")
        )

        def semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
            return left.alias("x").join(
                right.alias("y").hint("merge"), join_cond, "left_semi"
            )

        # Both sides of the join reuse one shuffle of the indexed entries. This requires the union to stay below
        # the join in the plan, and the null filters Spark would infer for only one side to be applied to both.
        unskewed = unskewed.where(
            " AND ".join(f"{name} IS NOT NULL" for name in unskewed.columns)
        )
        num_partitions = get_shuffle_partitions(entries.sparkSession)
        is_indexed = self._is_indexed()
        indexed, unindexed = (
            unskewed.where(cond).repartition(num_partitions, "bucket")
            for cond in (is_indexed, ~is_indexed)
        )
        probes = evaluate_once(
            indexed.union(unindexed),
            ["bucket"],
            **{name: F.col(name) for name in _SKETCH_COLUMNS},
        )
        candidates = self.store(semi_join(probes, indexed))
        # Recover indexed entries that only match unindexed ones by joining back from the unindexed candidates.
        larger = candidates.where(~is_indexed)
        smaller = semi_join(
            prefilter_by_keys(unskewed.where(is_indexed), larger, "bucket"), larger
        ).withColumn("parts", F.lit(1))
        extra_candidates = self.store(
            smaller.unionByName(
                entries.where("frequent").drop("frequent").join(skewed, "bucket")
            )
        )
        return (
            candidates.withColumn("parts", F.lit(1))
            .unionByName(extra_candidates)
            .selectExpr("*", "int(pmod(xxhash64(bucket, key, line), parts)) AS part")
        )

    def _likely_pairs(self, entries: DataFrame) -> DataFrame:
        """Pair each entry with the previous two in its part and the earlier entry with the fewest skipped tokens."""
        window = Window.partitionBy("bucket", "part").orderBy(*_ID_COLUMNS)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        fewest_skipped = F.min(F.struct(F.expr("size - reach"), "x")).over(preceding)[
            "x"
        ]
        candidates = F.array(
            fewest_skipped, F.lag("x", 1).over(window), F.lag("x", 2).over(window)
        )
        return (
            entries.withColumn("x", F.struct(*_SKETCH_COLUMNS))
            .select("x", candidates.alias("partners"))
            .select("x", F.explode("partners").alias("y"))
            .where(F.expr(_Y_IS_EARLIER) & self._may_match())
        )

    def _all_pairs(self, unmatched: DataFrame, entries: DataFrame) -> DataFrame:
        """Pair each ``unmatched`` entry with every earlier entry in its bucket that passes the filters."""
        entries, unmatched = (
            df.withColumn("indexed", self._is_indexed()) for df in (entries, unmatched)
        )
        probes = unmatched.selectExpr(
            "*",
            "explode(sequence(0, parts - 1)) AS to_part",
            "explode(if(indexed, array(true, false), array(true))) AS to_indexed",
        )
        join_cond = F.expr(
            f"x.bucket = y.bucket AND x.to_part = y.part AND x.to_indexed = y.indexed AND {_Y_IS_EARLIER}"
        )
        return probes.alias("x").join(
            entries.alias("y").hint("merge"), join_cond & self._may_match()
        )

    def _verified(self, pairs: DataFrame, contents: DataFrame) -> DataFrame:
        """Return the IDs of sets ``x`` whose exact Jaccard similarity to any paired ``y`` meets the threshold."""
        numer, denom = self.threshold.as_integer_ratio()
        other_contents = contents.selectExpr(
            "key AS other_key", "line AS other_line", "content AS other"
        )
        total_size = "bigint(x.size + y.size) AS sizes"
        joined = (
            pairs.selectExpr(
                "x.key",
                "x.line",
                "y.key AS other_key",
                "y.line AS other_line",
                total_size,
            )
            .distinct()
            .join(other_contents, ["other_key", "other_line"])
            .join(contents, _ID_COLUMNS)
        )
        overlap = F.size(
            F.array_remove(
                F.array_intersect(self.words("content"), self.words("other")), ""
            )
        ).cast("long")
        matches = joined.where(overlap * (numer + denom) >= F.col("sizes") * numer)
        # Grouping directly on the join keys would stop Spark from splitting skewed partitions.
        return (
            matches.select(F.struct(*_ID_COLUMNS).alias("name"))
            .distinct()
            .select("name.*")
        )
