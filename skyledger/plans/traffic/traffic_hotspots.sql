-- Dense quarter-degree cells, with the totals of all cells that they are connected to.
WITH RECURSIVE cells AS (
  SELECT CAST(floor(4 * lat) AS INT) AS y, CAST(floor(4 * lng) AS INT) AS x, count(*) AS reports
  FROM $positioned_reports WHERE alt < 3000 AND lng < 180 GROUP BY ALL
), dense AS (
  SELECT * FROM cells WHERE reports > (SELECT avg(reports) FROM cells)
), touching AS (
  SELECT a.y, a.x, b.y AS to_y, b.x AS to_x, b.reports AS to_reports
  FROM dense a JOIN dense b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 1439)
), reached(cell_y, cell_x, reports, y, x, there) AS (
  SELECT y, x, reports, y, x, reports FROM dense
  UNION
  SELECT cell_y, cell_x, reports, to_y, to_x, to_reports FROM reached JOIN touching USING (y, x)
)
SELECT cell_y, cell_x, reports,
  first(y ORDER BY there DESC, y, x) AS peak_y, first(x ORDER BY there DESC, y, x) AS peak_x,
  count(*) AS hotspot_cells, CAST(sum(there) AS BIGINT) AS hotspot_reports
FROM reached
GROUP BY ALL
