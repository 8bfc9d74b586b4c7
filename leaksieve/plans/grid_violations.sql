-- The job grid_violations stated plainly for DuckDB; the tests compare the two.
WITH marked AS (
    SELECT *, r >= 0 AND c >= 0 AS inside, count(*) OVER place > 1 AS repeated,
           bool_or(v = 0) OVER place AND bool_or(v = 1) OVER place AS conflicting
    FROM grid_cells
    WINDOW place AS (PARTITION BY grid_id, r, c)
), counted AS (
    SELECT grid_id,
           coalesce(max(r::BIGINT + 1) FILTER (inside), 0) AS n_rows,
           coalesce(max(c::BIGINT + 1) FILTER (inside), 0) AS n_cols,
           n_rows * n_cols - count(DISTINCT (r, c)) FILTER (inside) AS missing_cells,
           count(DISTINCT (r, c)) FILTER (repeated) AS repeated_cells,
           count(DISTINCT (r, c)) FILTER (conflicting) AS conflicting_cells,
           count(*) FILTER (v IS NULL OR v NOT IN (0, 1)) AS bad_values,
           count(*) FILTER (NOT inside) AS outside_rows
    FROM marked
    GROUP BY grid_id
)
SELECT *, missing_cells + repeated_cells + conflicting_cells + bad_values + outside_rows = 0 AS valid
FROM counted
