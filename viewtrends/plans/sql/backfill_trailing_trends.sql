WITH a AS (
  SELECT CAST(unnest(generate_series(DATE '2011-01-14', DATE '2011-03-31', INTERVAL 1 DAY)) AS DATE) AS anchor
),
w AS (
  SELECT a.anchor, d.name, coalesce(d.n_view, 0) AS n, date_diff('day', d.date_time, a.anchor) AS lag
  FROM daily_trends d JOIN a ON d.date_time BETWEEN a.anchor - INTERVAL 30 DAY AND a.anchor
  WHERE (NOT contains(d.name, ':') AND NOT contains(lower(d.name), 'wiki') AND length(d.name) > 3)
),
t AS (
  SELECT anchor, name, CAST(sum(n) AS BIGINT) AS n_view,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 0), 0) AS BIGINT) AS d00,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 1), 0) AS BIGINT) AS d01,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 2), 0) AS BIGINT) AS d02,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 3), 0) AS BIGINT) AS d03,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 4), 0) AS BIGINT) AS d04,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 5), 0) AS BIGINT) AS d05,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 6), 0) AS BIGINT) AS d06,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 7), 0) AS BIGINT) AS d07,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 8), 0) AS BIGINT) AS d08,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 9), 0) AS BIGINT) AS d09,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 10), 0) AS BIGINT) AS d10,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 11), 0) AS BIGINT) AS d11,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 12), 0) AS BIGINT) AS d12,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 13), 0) AS BIGINT) AS d13,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 14), 0) AS BIGINT) AS d14,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 15), 0) AS BIGINT) AS d15,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 16), 0) AS BIGINT) AS d16,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 17), 0) AS BIGINT) AS d17,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 18), 0) AS BIGINT) AS d18,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 19), 0) AS BIGINT) AS d19,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 20), 0) AS BIGINT) AS d20,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 21), 0) AS BIGINT) AS d21,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 22), 0) AS BIGINT) AS d22,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 23), 0) AS BIGINT) AS d23,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 24), 0) AS BIGINT) AS d24,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 25), 0) AS BIGINT) AS d25,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 26), 0) AS BIGINT) AS d26,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 27), 0) AS BIGINT) AS d27,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 28), 0) AS BIGINT) AS d28,
         CAST(coalesce(sum(n) FILTER (WHERE lag = 29), 0) AS BIGINT) AS d29
  FROM w GROUP BY anchor, name
),
r AS (SELECT *, row_number() OVER (PARTITION BY anchor ORDER BY n_view DESC, name ASC) AS rk FROM t)
SELECT anchor AS date_time, n_view, name, d00, d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16, d17, d18, d19, d20, d21, d22, d23, d24, d25, d26, d27, d28, d29 FROM r WHERE rk <= 100
