"""Connected-component labelling on grids: mine clusters, and mine-free regions with their borders.

Each grid is partitioned into fixed-size tiles. A task labels the partial areas within a tile and its
one-cell halo, which fully resolves nearly all areas. Only partial areas that reach a tile boundary
become graph nodes, connected by an edge where two tiles share a cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.operators.components import (
    EDGES_PER_TASK,
    connected_components,
    find_component_roots,
)
from leaksieve.operators.grids import STRIP_WIDTH, pack_cells, with_neighbour_masks
from leaksieve.session import checkpoint_frame, ship_with_tasks

ship_with_tasks(__name__)

TILE_SIZE = 16 * STRIP_WIDTH

_PARTIAL_AREA_SCHEMA = (
    "grid_id bigint, cells bigint, first_cell bigint, max_r int, min_c int, max_c int,"
    " border_cells bigint, seam array<bigint>, shared_border array<bigint>"
)
_TILE_KEY = ("grid_id", "top", "left")

# Cells are identified across tiles by a packed integer id that sorts by row, then column.
_COLUMN_BITS = 32
_COLUMN_BIAS = 2**31


def find_mine_clusters(
    cells: DataFrame, tile: int = TILE_SIZE, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the first mine, size and bounding box of each 8-connected cluster of mines."""
    strips = pack_cells(cells.where("v = 1")).selectExpr(
        "*", "mines AS members", "0L AS fringe"
    )
    return _find_connected_areas(strips, tile, edges_per_task).selectExpr(
        "grid_id", "first_r", "first_c", "cells AS mines", "max_r", "min_c", "max_c"
    )


def find_open_regions(
    cells: DataFrame, tile: int = TILE_SIZE, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each connected region of cells with a mine count of zero, and its number of border cells."""
    strips = (
        with_neighbour_masks(pack_cells(cells))
        .selectExpr("*", "above | level | below AS columns")
        .selectExpr("*", "columns | columns >> 1 | columns >> 2 AS near")
        .selectExpr(
            "*",
            "present & ~near AS members",
            "present & near & ~(level >> 1) AS fringe",
        )
    )
    return _find_connected_areas(strips, tile, edges_per_task).selectExpr(
        "grid_id", "first_r", "first_c", "cells AS open_cells", "border_cells"
    )


def _find_connected_areas(
    strips: DataFrame, tile: int, edges_per_task: int
) -> DataFrame:
    """Find the connected areas in the ``members`` bitmask and count each one's ``fringe`` neighbours."""
    if tile <= 0 or tile % STRIP_WIDTH:
        raise ValueError(
            f"tile must be a positive multiple of {STRIP_WIDTH}, got {tile}"
        )
    partial_areas = checkpoint_frame(
        _replicate_to_tiles(strips, tile)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "r", "strip")
        .mapInArrow(
            lambda batches: (
                _TileBatch(table, tile).pieces() for table in _rebatch_by_tile(batches)
            ),
            _PARTIAL_AREA_SCHEMA,
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    interior_areas = partial_areas.where("size(seam) = 0").drop(
        "node", "seam", "shared_border"
    )
    merged_areas = _merge_partial_areas(
        partial_areas.where("size(seam) > 0"), edges_per_task
    )
    return interior_areas.unionByName(merged_areas).selectExpr(
        "*",
        f"int(first_cell >> {_COLUMN_BITS}) AS first_r",
        f"int((first_cell & {2**_COLUMN_BITS - 1}) - {_COLUMN_BIAS}) AS first_c",
    )


def _replicate_to_tiles(strips: DataFrame, tile: int) -> DataFrame:
    """Replicate each strip to every tile that contains or borders it, keyed by ``top`` and ``left``.

    Tiles start one strip width before the origin, so small grids do not touch a tile boundary.
    """

    def explode_tile_origins(low: str, high: str) -> str:
        bounds = (
            f"{coord} - pmod({coord} + {STRIP_WIDTH}, {tile})" for coord in (low, high)
        )
        return f"explode(sequence({', '.join(bounds)}, {tile}))"

    return (
        strips.where("members | fringe != 0")
        .select("grid_id", "r", "strip", "members", "fringe")
        .selectExpr("*", f"{explode_tile_origins('r - 1', 'r + 1')} AS top")
        .selectExpr(
            "*",
            f"{explode_tile_origins(f'strip * {STRIP_WIDTH} - 1', f'(strip + 1) * {STRIP_WIDTH}')} AS left",
        )
    )


def _merge_partial_areas(partial_areas: DataFrame, edges_per_task: int) -> DataFrame:
    # A cell appears in at most four tiles, which bounds the collected list.
    edges = (
        partial_areas.selectExpr("grid_id", "node", "explode(seam) AS cell")
        .groupBy("grid_id", "cell")
        .agg(F.collect_list("node").alias("nodes"))
        .selectExpr("array_min(nodes) AS a", "explode(nodes) AS b")
    )
    return (
        partial_areas.join(connected_components(edges, edges_per_task), "node")
        .selectExpr("*", "posexplode_outer(shared_border) AS (place, shared_cell)")
        .withColumn("once", F.expr("if(place > 0, 0, 1)"))
        .groupBy("grid_id", "component")
        .agg(
            F.expr("sum(cells * once) AS cells"),
            F.expr("min(first_cell) AS first_cell"),
            F.expr("max(max_r) AS max_r"),
            F.expr("min(min_c) AS min_c"),
            F.expr("max(max_c) AS max_c"),
            F.expr(
                "sum(border_cells * once) + count(DISTINCT shared_cell) AS border_cells"
            ),
        )
        .drop("component")
    )


def _get_tile_indices(strips: pa.Table) -> np.ndarray:
    """Return the zero-based tile index of each strip. The input must be sorted by tile."""
    key_changed = np.any(
        [np.diff(strips[name].to_numpy()) != 0 for name in _TILE_KEY], axis=0
    )
    return np.concatenate([[0], np.cumsum(key_changed)])


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted strips so that no tile is split across batches."""
    pending_batches = []
    for batch in batches:
        strips = pa.Table.from_batches([*pending_batches, batch])
        tile_indices = _get_tile_indices(strips)
        last_tile_start = np.searchsorted(tile_indices, tile_indices[-1])
        if last_tile_start:
            yield strips[:last_tile_start]
        pending_batches = strips[last_tile_start:].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


class _TileBatch:
    """A batch of tiles, stacked vertically into one padded board to reduce the overhead of small tiles.

    A cell's ``spot`` is its row-major flat index on that board.
    """

    def __init__(self, strips: pa.Table, tile: int) -> None:
        self._strips = {name: strips[name].to_numpy() for name in strips.column_names}
        self._numbers = _get_tile_indices(strips)
        self._tile = tile
        self._side = tile + 3

    def pieces(self) -> pa.RecordBatch:
        """Label the member cells of each tile and its halo, and return one row per partial area.

        ``cells`` and ``border_cells`` exclude halo cells. ``seam`` lists the area's cells that also
        appear in other tiles. To avoid double counting, a fringe cell between partial areas that may
        later be merged is listed in ``shared_border`` instead of being counted.
        """
        members = self._cells("members", min_depth=-1)
        fringe = self._cells("fringe", min_depth=0)
        edges = self._touching(members.spot, members.spot, forward_only=True)
        roots, labels = np.unique(
            find_component_roots(len(members.spot), *edges), return_inverse=True
        )
        num_areas = len(roots)
        on_seam = members.depth <= 0

        border_idx, member_idx = self._touching(fringe.spot, members.spot)
        border_idx, border_labels = np.divmod(
            np.unique(border_idx * num_areas + labels[member_idx]), max(num_areas, 1)
        )
        may_merge = np.isin(border_labels, labels[on_seam])
        is_shared = may_merge & (np.bincount(border_idx, may_merge)[border_idx] > 1)

        def reduce_by_area(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            result = values[roots]
            ufunc.at(result, labels, values)
            return result.astype(np.int32)

        return pa.record_batch(
            {
                "grid_id": members.grid_id[roots],
                "cells": np.bincount(labels[members.depth >= 0], minlength=num_areas),
                "first_cell": members.ids(roots),
                "max_r": reduce_by_area(np.maximum, members.r),
                "min_c": reduce_by_area(np.minimum, members.c),
                "max_c": reduce_by_area(np.maximum, members.c),
                "border_cells": np.bincount(
                    border_labels[~is_shared], minlength=num_areas
                ),
                "seam": _collect_lists(
                    labels[on_seam], members.ids(on_seam), num_areas
                ),
                "shared_border": _collect_lists(
                    border_labels[is_shared],
                    fringe.ids(border_idx[is_shared]),
                    num_areas,
                ),
            }
        )

    def _cells(self, mask_col: str, min_depth: int) -> _Cells:
        strip_idx, bit_idx = np.nonzero(
            (self._strips[mask_col][:, None] >> np.arange(STRIP_WIDTH)) & 1
        )
        grid_id, top, left, r = (
            self._strips[name][strip_idx] for name in (*_TILE_KEY, "r")
        )
        c = self._strips["strip"][strip_idx] * STRIP_WIDTH + bit_idx
        local_r, local_c = r - top, c - left
        depth = np.minimum(
            np.minimum(local_r, local_c), self._tile - 1 - np.maximum(local_r, local_c)
        )
        flat_idx = (
            self._numbers[strip_idx] * self._side + local_r
        ) * self._side + local_c
        return _Cells(
            *(values[depth >= min_depth] for values in (grid_id, r, c, depth, flat_idx))
        )

    def _touching(
        self, sources: np.ndarray, targets: np.ndarray, forward_only: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of adjacent cells in ``sources`` and ``targets``.

        Both arrays hold flat cell indices, and ``targets`` must be sorted.
        """
        offsets = np.array([1, self._side - 1, self._side, self._side + 1])
        neighbours = (
            sources
            + (offsets if forward_only else np.concatenate([offsets, -offsets]))[
                :, None
            ]
        )
        target_idx = np.searchsorted(targets, neighbours)
        is_match = np.append(targets, np.iinfo(np.int64).max)[target_idx] == neighbours
        return np.nonzero(is_match)[1], target_idx[is_match]


class _Cells(NamedTuple):
    """Cells sorted by flat index (``spot``). ``depth`` is 0 on a tile's boundary and -1 in its halo."""

    grid_id: np.ndarray
    r: np.ndarray
    c: np.ndarray
    depth: np.ndarray
    spot: np.ndarray

    def ids(self, indexer: np.ndarray) -> np.ndarray:
        return (self.r[indexer] << _COLUMN_BITS) + (self.c[indexer] + _COLUMN_BIAS)


def _collect_lists(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Collect ``values`` into one list per group id from 0 to ``num_groups - 1``."""
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(group_ids, minlength=num_groups))]
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values[np.argsort(group_ids, kind="stable")]
    )
