"""Reference implementations of the Minesweeper grid jobs."""

from collections import Counter
from functools import cache
from itertools import product

from tests.brute_force.folder import connected_components, group_by


def around(cell):
    *grid_key, r, c = cell
    return {
        (*grid_key, *position)
        for position in product(range(r - 1, r + 2), range(c - 1, c + 2))
    } - {cell}


def solve(cells, mines):
    adjacent_mine_counts = Counter(
        neighbour for mine in mines for neighbour in around(mine)
    )
    return {cell: 9 if cell in mines else adjacent_mine_counts[cell] for cell in cells}


def board_problem(rows):
    if rows is None:
        return "not_a_list"
    for row in rows:
        if row is None:
            return "not_a_list"
        if len(row) != len(rows[0]):
            return "ragged"
        if set(row) - {0, 1}:
            return "bad_cell"
    return None


def solve_boards(data):
    for board in data.rows("boards"):
        if error := board_problem(board.cells):
            yield board.board_id, error, None
            continue
        values = {
            (r, c): v for r, row in enumerate(board.cells) for c, v in enumerate(row)
        }
        solution = solve(values, {cell for cell, v in values.items() if v})
        solved_rows = [
            [solution[r, c] for c in range(len(row))]
            for r, row in enumerate(board.cells)
        ]
        yield board.board_id, None, solved_rows


@cache
def counts(data):
    def get_cells_with_values(*values):
        return {(x.grid_id, x.r, x.c) for x in data.rows("grid_cells") if x.v in values}

    return solve(get_cells_with_values(0, 1), get_cells_with_values(1))


def grid_neighbour_counts(data):
    return [(*cell, count) for cell, count in counts(data).items()]


def grid_violations(data):
    for grid_id, rows in group_by(data.rows("grid_cells"), lambda x: x.grid_id).items():
        rows_by_position = group_by(rows, lambda x: (x.r, x.c))
        valid_positions = [
            position for position in rows_by_position if min(position) >= 0
        ]
        height, width = (
            max((p[axis] + 1 for p in valid_positions), default=0) for axis in (0, 1)
        )
        violation_counts = (
            height * width - len(valid_positions),
            sum(len(group) > 1 for group in rows_by_position.values()),
            sum({0, 1} <= {x.v for x in group} for group in rows_by_position.values()),
            sum(x.v not in (0, 1) for x in rows),
            sum(min(x.r, x.c) < 0 for x in rows),
        )
        yield grid_id, height, width, *violation_counts, not any(violation_counts)


def solve_dense_grids(data):
    for grid_id, height, width, *_, is_valid in grid_violations(data):
        for r in range(height if is_valid else 0):
            row = [counts(data)[grid_id, r, c] for c in range(width)]
            yield grid_id, r, row, row.count(9)


def connected_regions(data, count):
    return connected_components(
        (cell for cell, value in counts(data).items() if value == count), around
    )


def grid_mine_clusters(data):
    for cluster in connected_regions(data, 9):
        _, rows, columns = zip(*cluster)
        yield *min(cluster), len(cluster), max(rows), min(columns), max(columns)


def grid_open_regions(data):
    for region in connected_regions(data, 0):
        neighbours = {neighbour for cell in region for neighbour in around(cell)}
        yield *min(region), len(region), sum(
            1 <= counts(data).get(cell, 0) <= 8 for cell in neighbours
        )
