WITH per_day AS (
  SELECT name, date_time, max(n_view) AS n_view
  FROM daily_trends
  WHERE name IS NOT NULL
  GROUP BY name, date_time
),
firsts AS (
  SELECT name, min(date_time) AS first_seen, count(*) AS days_seen
  FROM per_day
  GROUP BY name
)
SELECT f.name, f.first_seen, CAST(p.n_view AS BIGINT) AS first_views, CAST(f.days_seen AS BIGINT) AS days_seen
FROM firsts f
JOIN per_day p ON p.name = f.name AND p.date_time = f.first_seen
