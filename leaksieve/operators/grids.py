"""Mine counts for boards stored as nested arrays and for grids stored as one row per cell.

Grid cells are packed into strips: bitmasks of 32 consecutive cells in a grid row. Packing happens
before the first shuffle and deduplicates cells, and neighbours are found with bit shifts. Work is
never partitioned by grid alone, so one huge grid is distributed as evenly as many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.operators.columns import evaluate_once
from leaksieve.operators.skew import salted_join

MINE = 9
STRIP_BITS = 5
STRIP_WIDTH = 2**STRIP_BITS

_IS_VALID_CELL = "v IN (0, 1)"
_VIOLATION_COLUMNS = (
    "missing_cells",
    "repeated_cells",
    "conflicting_cells",
    "bad_values",
    "outside_rows",
)

# Mine count for the cell at bit j of a strip. Masks from with_neighbour_masks start one cell further left.
_MINE_COUNT = f"""
    if(getbit(level, j + 1) = 1, {MINE},
       bit_count(above >> j & 7) + bit_count(level >> j & 7) + bit_count(below >> j & 7))
"""


def validate_boards(boards: DataFrame) -> DataFrame:
    """Add ``problem``: the first validation error in ``cells`` in row order, or null for a valid board."""
    validation_error = """
        if(cells IS NULL, 'not_a_list', aggregate(cells, string(NULL), (found, row) -> coalesce(
            found,
            CASE WHEN row IS NULL THEN 'not_a_list'
                 WHEN size(row) != size(cells[0]) THEN 'ragged'
                 WHEN size(array_remove(array_remove(row, 0), 1)) > 0 THEN 'bad_cell' END)))
    """
    return evaluate_once(boards, boards.columns, problem=F.expr(validation_error))


def count_mines(boards: DataFrame) -> DataFrame:
    """Replace the ``cells`` of valid boards with mine ``counts``, summing each 3x3 window by column."""
    above, below = (
        f"coalesce(get(cells, {r}), array_repeat(0, size(row)))"
        for r in ("r - 1", "r + 1")
    )
    column_sums = f"""
        transform(cells, (row, r) ->
            zip_with(zip_with({above}, row, (a, b) -> a + b), {below}, (a, b) -> a + b))
    """
    counts = f"""
        zip_with(cells, {column_sums}, (row, sums) -> transform(row, (v, c) ->
            if(v = 1, {MINE}, coalesce(get(sums, c - 1), 0) + sums[c] + coalesce(get(sums, c + 1), 0))))
    """
    return boards.selectExpr("* EXCEPT (cells)", f"{counts} AS counts")


def bad_cells(cells: DataFrame) -> DataFrame:
    """Return the rows whose value is neither 0 nor 1, including nulls."""
    return cells.where(f"v IS NULL OR NOT {_IS_VALID_CELL}")


def pack_cells(cells: DataFrame) -> DataFrame:
    """Pack cells into ``present`` and ``mines`` bitmasks per ``grid_id, r, strip``, counting input ``rows``."""
    cell_mask = f"shiftleft(1L, c & {STRIP_WIDTH - 1})"
    return cells.groupBy(
        "grid_id",
        F.expr("bigint(r) AS r"),
        F.expr(f"bigint(c >> {STRIP_BITS}) AS strip"),
    ).agg(
        F.expr(f"bit_or(if({_IS_VALID_CELL}, {cell_mask}, 0L)) AS present"),
        F.expr(f"bit_or(if(v = 1, {cell_mask}, 0L)) AS mines"),
        F.expr("count(*) AS rows"),
    )


def with_neighbour_masks(strips: DataFrame) -> DataFrame:
    """Build each strip's mine bitmasks for the row ``above``, its own row (``level``) and the row ``below``.

    Each mask extends one cell beyond the strip on both sides.
    """
    masks_by_offset = {
        -1: f"shiftleft(mines & 1, {STRIP_WIDTH + 1})",
        0: "shiftleft(mines, 1)",
        1: f"shiftright(mines, {STRIP_WIDTH - 1})",
    }
    neighbour_structs = ", ".join(
        f"({row_offset} AS down, {strip_offset} AS rightwards, {mask} AS seen)"
        for row_offset in (-1, 0, 1)
        for strip_offset, mask in masks_by_offset.items()
    )
    is_same_strip = "down = 0 AND rightwards = 0"
    return (
        strips.selectExpr("*", f"inline(array({neighbour_structs}))")
        .where(f"seen != 0 OR {is_same_strip}")
        .groupBy(
            "grid_id", F.expr("r + down AS r"), F.expr("strip + rightwards AS strip")
        )
        .agg(
            F.expr(f"bit_or(if({is_same_strip}, present, 0L)) AS present"),
            F.expr("bit_or(if(down = 1, seen, 0L)) AS above"),
            F.expr("bit_or(if(down = 0, seen, 0L)) AS level"),
            F.expr("bit_or(if(down = -1, seen, 0L)) AS below"),
        )
        .where("present != 0")
    )


def neighbour_counts(cells: DataFrame) -> DataFrame:
    """Return each cell's adjacent mine count, or 9 for a mine. Missing cells are treated as mine-free."""
    return (
        with_neighbour_masks(pack_cells(cells))
        .selectExpr("*", f"explode(sequence(0, {STRIP_WIDTH - 1})) AS j")
        .where("getbit(present, j) = 1")
        .selectExpr(
            "grid_id",
            "int(r) AS r",
            f"int(strip * {STRIP_WIDTH} + j) AS c",
            f"{_MINE_COUNT} AS mine_count",
        )
    )


def count_violations(cells: DataFrame) -> DataFrame:
    """Count each grid's violations by type. A valid grid is a dense rectangle of 0s and 1s from (0, 0)."""
    cell_counts = cells.groupBy("grid_id", "r", "c").agg(
        F.expr("count(*) AS rows"),
        F.expr("count_if(v = 0) AS zeros"),
        F.expr("count_if(v = 1) AS ones"),
    )
    in_bounds = "r >= 0 AND c >= 0"
    return (
        cell_counts.groupBy("grid_id")
        .agg(
            F.expr(f"max(if({in_bounds}, r + 1L, 0L)) AS n_rows"),
            F.expr(f"max(if({in_bounds}, c + 1L, 0L)) AS n_cols"),
            F.expr(f"count_if({in_bounds}) AS filled"),
            F.expr("count_if(rows > 1) AS repeated_cells"),
            F.expr("count_if(zeros > 0 AND ones > 0) AS conflicting_cells"),
            F.expr("sum(rows - zeros - ones) AS bad_values"),
            F.expr(f"sum(if({in_bounds}, 0, rows)) AS outside_rows"),
        )
        .withColumn("missing_cells", F.expr("n_rows * n_cols - filled"))
        .selectExpr(
            "grid_id",
            "n_rows",
            "n_cols",
            *_VIOLATION_COLUMNS,
            f"greatest({', '.join(_VIOLATION_COLUMNS)}) = 0 AS valid",
        )
    )


def validate_dense_grids(strips: DataFrame) -> DataFrame:
    """Return ``grid_id, valid`` as in ``count_violations``, using packed strips to avoid shuffling cells."""
    width = f"max(strip * {STRIP_WIDTH} + length(bin(present)))"
    is_valid = f"""
        min(r) >= 0 AND min(strip) >= 0 AND sum(bit_count(present)) = sum(rows)
        AND sum(rows) = (max(r) + 1) * {width}
    """
    return strips.groupBy("grid_id").agg(F.expr(is_valid).alias("valid"))


def solve_rows(strips: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return an array of mine ``counts`` per row of each grid that passed ``validate_dense_grids``."""
    valid_ids = validation_results.where("valid").select("grid_id")
    valid_strips = salted_join(strips, valid_ids, ["grid_id"], ["r", "strip"])
    counts = (
        f"transform(sequence(0, bit_count(present) - 1), j -> {_MINE_COUNT}) AS counts"
    )
    return (
        with_neighbour_masks(valid_strips)
        .selectExpr("*", counts)
        .groupBy("grid_id", F.expr("int(r) AS r"))
        .agg(
            F.expr(
                "flatten(sort_array(collect_list((strip, counts))).counts) AS counts"
            ),
            F.expr("int(sum(bit_count(level >> 1 & present))) AS mines"),
        )
    )
