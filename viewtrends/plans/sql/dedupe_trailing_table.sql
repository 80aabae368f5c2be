WITH dd AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY date_time, name ORDER BY n_view DESC) AS pick FROM trailing_trends
  ) WHERE pick = 1
)
SELECT date_time, n_view, name, d00, d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16, d17, d18, d19, d20, d21, d22, d23, d24, d25, d26, d27, d28, d29 FROM dd
