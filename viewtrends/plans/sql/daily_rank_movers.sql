WITH per_key AS (
  SELECT date_time, name, max(n_view) AS n_view
  FROM daily_trends
  WHERE name IS NOT NULL AND n_view IS NOT NULL
  GROUP BY date_time, name
),
ranked AS (
  SELECT date_time, name, n_view,
         row_number() OVER (PARTITION BY date_time ORDER BY n_view DESC, name ASC) AS rank
  FROM per_key
  QUALIFY rank <= 100
)
SELECT r.date_time, CAST(r.rank AS INTEGER) AS rank, r.name, CAST(r.n_view AS BIGINT) AS n_view,
       CAST(p.rank AS INTEGER) AS previous_rank, CAST(p.rank - r.rank AS INTEGER) AS change
FROM ranked r
LEFT JOIN ranked p ON p.name = r.name AND CAST(p.date_time + INTERVAL 1 DAY AS DATE) = r.date_time
