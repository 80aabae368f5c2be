WITH a AS (
  SELECT CAST(unnest(generate_series(DATE '2011-01-14', DATE '2011-03-31', INTERVAL 1 DAY)) AS DATE) AS anchor
),
t AS (
  SELECT a.anchor, d.name, CAST(sum(coalesce(d.n_view, 0)) AS BIGINT) AS n_view, CAST(count(*) AS INTEGER) AS days
  FROM daily_trends d JOIN a ON d.date_time BETWEEN a.anchor - INTERVAL 30 DAY AND a.anchor
  WHERE (NOT contains(d.name, ':') AND NOT contains(lower(d.name), 'wiki') AND length(d.name) > 3)
  GROUP BY a.anchor, d.name
)
SELECT anchor AS date_time, name, n_view, days,
       CAST(row_number() OVER (PARTITION BY anchor ORDER BY n_view DESC, name ASC) AS INTEGER) AS rank
FROM t
