WITH dd AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY date_time, name ORDER BY n_view DESC) AS pick FROM trailing_trends
  ) WHERE pick = 1
),
j AS (
  SELECT t.date_time, t.name, coalesce(t.d00, 0) AS d00, CAST(coalesce(d.n_view, 0) AS BIGINT) AS daily_n_view
  FROM dd t LEFT JOIN daily_trends d ON d.date_time = t.date_time AND d.name = t.name
)
SELECT date_time, name, d00, daily_n_view FROM j WHERE d00 <> daily_n_view
