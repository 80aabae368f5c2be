WITH dd AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY date_time, name ORDER BY n_view DESC) AS pick FROM trailing_trends
  ) WHERE pick = 1
),
u AS (
  SELECT date_time, name, CAST(substr(cell, 2, 2) AS INTEGER) AS i, v
  FROM (UNPIVOT (SELECT date_time, name, d00, d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16, d17, d18, d19, d20, d21, d22, d23, d24, d25, d26, d27, d28, d29 FROM dd) ON d00, d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16, d17, d18, d19, d20, d21, d22, d23, d24, d25, d26, d27, d28, d29 INTO NAME cell VALUE v)
  WHERE v IS NOT NULL
),
p AS (
  SELECT date_time, name, first(i ORDER BY v DESC, i ASC) AS peak_lag, max(v) AS peak_views,
         first(i ORDER BY v ASC, i ASC) AS low_lag, min(v) AS low_views
  FROM u GROUP BY date_time, name
)
SELECT t.date_time, t.name, CAST(p.peak_lag AS INTEGER) AS peak_lag, CAST(p.peak_views AS BIGINT) AS peak_views,
       CAST(p.low_lag AS INTEGER) AS low_lag, CAST(p.low_views AS BIGINT) AS low_views
FROM dd t LEFT JOIN p ON p.date_time = t.date_time AND p.name = t.name
