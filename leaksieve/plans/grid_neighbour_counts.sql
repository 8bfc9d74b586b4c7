-- The job grid_neighbour_counts stated plainly for DuckDB; the tests compare the two.
WITH cells AS (
    SELECT grid_id, r, c, max(v) AS v FROM grid_cells WHERE v IN (0, 1) GROUP BY ALL
), near AS (
    SELECT grid_id, r + (k // 3 - 1) AS r, c + (k % 3 - 1) AS c, count(*) AS mines
    FROM (SELECT *, unnest(range(9)) AS k FROM cells WHERE v = 1)
    GROUP BY ALL
)
SELECT cells.grid_id, cells.r, cells.c, (CASE WHEN v = 1 THEN 9 ELSE coalesce(mines, 0) END)::INT AS mine_count
FROM cells
LEFT JOIN near USING (grid_id, r, c)
