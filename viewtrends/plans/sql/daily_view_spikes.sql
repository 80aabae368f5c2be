WITH rows AS (
  SELECT date_time, name, n_view, date_diff('day', DATE '1970-01-01', date_time) AS day_no
  FROM daily_trends
  WHERE n_view IS NOT NULL AND NOT contains(name, ':') AND NOT contains(lower(name), 'wiki') AND length(name) > 3
),
scored AS (
  SELECT date_time, name, n_view,
         coalesce(sum(n_view) OVER (PARTITION BY name ORDER BY day_no RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) / 7.0 AS prior_avg
  FROM rows
),
ranked AS (
  SELECT *, n_view / (prior_avg + 1.0) AS spike,
         row_number() OVER (PARTITION BY date_time ORDER BY n_view / (prior_avg + 1.0) DESC, name ASC) AS rank
  FROM scored WHERE n_view >= 1000
)
SELECT date_time, CAST(rank AS INTEGER) AS rank, name, n_view, CAST(prior_avg AS DOUBLE) AS prior_avg, CAST(spike AS DOUBLE) AS spike
FROM ranked WHERE rank <= 10
