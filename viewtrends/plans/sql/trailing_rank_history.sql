WITH dd AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY date_time, name ORDER BY n_view DESC) AS pick FROM trailing_trends
  ) WHERE pick = 1
),
r AS (SELECT date_time, name, n_view, CAST(row_number() OVER (PARTITION BY date_time ORDER BY n_view DESC, name ASC) AS INTEGER) AS rank FROM dd)
SELECT c.date_time, c.name, c.n_view, c.rank, p.rank AS previous_rank, p.rank - c.rank AS change
FROM r c LEFT JOIN r p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
