"""Minesweeper grid jobs. In a solved grid, mines are 9 and other cells hold their adjacent mine count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaksieve.errors import require_empty
from leaksieve.operators import grid_areas, grids
from leaksieve.session import checkpoint_frame
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import Tables


def solve_boards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Solve small boards that are stored one per row.

    A board with a null or ragged row, or a cell other than 0 or 1, gets a ``problem`` instead of
    ``counts`` and is quarantined. With ``strict``, an invalid board fails the job.
    """
    boards = grids.validate_boards(Tables(spark, data_dir).read_spread("boards"))
    invalid_boards = boards.where("problem IS NOT NULL")
    if strict:
        require_empty(invalid_boards, "invalid boards")
    published = Output(spark, out_dir).publish_together(
        solved_boards=grids.count_mines(boards.where("problem IS NULL")).drop(
            "problem"
        ),
        invalid_boards=invalid_boards,
    )
    validation_errors = published["invalid_boards"].drop("cells")
    return validation_errors.unionByName(
        published["solved_boards"], allowMissingColumns=True
    )


def grid_neighbour_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Solve grids of any size or sparsity, cell by cell.

    Missing cells are treated as empty, and a duplicated cell is a mine if any of its rows marks it as
    one. Rows with a value other than 0 or 1 are quarantined.
    """
    cells = Tables(spark, data_dir).read("grid_cells")
    published = Output(spark, out_dir).publish_together(
        neighbour_counts=grids.neighbour_counts(cells), bad_cells=grids.bad_cells(cells)
    )
    return published["neighbour_counts"]


def grid_violations(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Check that each grid is a valid rectangle and count its violations.

    Violations are missing, duplicate and conflicting cells, values other than 0 or 1, and negative
    coordinates. With ``strict``, any violation fails the job.
    """
    report = grids.count_violations(Tables(spark, data_dir).read("grid_cells"))
    if strict:
        report = checkpoint_frame(report)
        require_empty(report.where("NOT valid"), "invalid grids")
    return report


def solve_dense_grids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the solution of every valid grid as one array per row.

    Grids that fail any ``grid_violations`` check are listed as rejected and not solved.
    """
    strips = checkpoint_frame(
        grids.pack_cells(Tables(spark, data_dir).read("grid_cells"))
    )
    validation_results = grids.validate_dense_grids(strips)
    published = Output(spark, out_dir).publish_together(
        solved_grids=grids.solve_rows(strips, validation_results),
        rejected_grids=validation_results.where("NOT valid").select("grid_id"),
    )
    return published["solved_grids"]


def grid_mine_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of mines, including diagonal neighbours.

    Returns each cluster's size and bounding box, identified by its first mine in row-major order.
    """
    return grid_areas.find_mine_clusters(Tables(spark, data_dir).read("grid_cells"))


def grid_open_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the regions that a single click would reveal.

    A region is a connected component of cells with no adjacent mines, identified by its first cell in
    row-major order. Its border consists of the adjacent numbered cells.
    """
    return grid_areas.find_open_regions(Tables(spark, data_dir).read("grid_cells"))
