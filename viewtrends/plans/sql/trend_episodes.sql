WITH labels AS ({title_labels}),
candidates AS (
  SELECT date_time, name, n_view, row_number() OVER (PARTITION BY date_time ORDER BY n_view DESC, name) AS position
  FROM daily_trends WHERE n_view IS NOT NULL QUALIFY position <= 50
),
pages AS (
  SELECT date_time, name, n_view, CAST(row_number() OVER (PARTITION BY date_time ORDER BY position) AS INTEGER) AS rank
  FROM candidates JOIN labels USING (name) WHERE kept QUALIFY rank <= 10
),
runs AS (
  SELECT *, date_time - CAST(dense_rank() OVER (PARTITION BY name ORDER BY date_time) AS INTEGER) AS run FROM pages
)
SELECT name, min(date_time) AS first_day, max(date_time) AS last_day, CAST(max(date_time) - min(date_time) + 1 AS INTEGER) AS days,
       CAST(sum(n_view) AS BIGINT) AS n_view, min(rank) AS best_rank, first(date_time ORDER BY n_view DESC, date_time) AS peak_day
FROM runs GROUP BY name, run
