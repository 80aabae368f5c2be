WITH best_rows AS (
  SELECT *, row_number() OVER (PARTITION BY date_time, name ORDER BY n_view DESC) AS copy FROM trailing_trends
),
points AS (
  SELECT date_time, name, CAST(unnest([coalesce(d00, 0), coalesce(d01, 0), coalesce(d02, 0), coalesce(d03, 0), coalesce(d04, 0), coalesce(d05, 0), coalesce(d06, 0), coalesce(d07, 0), coalesce(d08, 0), coalesce(d09, 0), coalesce(d10, 0), coalesce(d11, 0), coalesce(d12, 0), coalesce(d13, 0), coalesce(d14, 0), coalesce(d15, 0), coalesce(d16, 0), coalesce(d17, 0), coalesce(d18, 0), coalesce(d19, 0), coalesce(d20, 0), coalesce(d21, 0), coalesce(d22, 0), coalesce(d23, 0), coalesce(d24, 0), coalesce(d25, 0), coalesce(d26, 0), coalesce(d27, 0), coalesce(d28, 0), coalesce(d29, 0)]) AS DOUBLE) AS x, unnest(range(30)) AS lag
  FROM best_rows WHERE copy = 1
),
centred AS (SELECT *, x - avg(x) OVER (PARTITION BY date_time, name) AS c FROM points),
lengths AS (SELECT date_time, name, sqrt(sum(c * c)) AS len FROM centred GROUP BY ALL HAVING max(x) > min(x)),
pairs AS (
  SELECT a.date_time, a.name, b.name AS related, sum(a.c * b.c) / any_value(la.len) / any_value(lb.len) AS r
  FROM centred a JOIN centred b ON a.date_time = b.date_time AND a.lag = b.lag AND a.name <> b.name
  JOIN lengths la ON la.date_time = a.date_time AND la.name = a.name
  JOIN lengths lb ON lb.date_time = b.date_time AND lb.name = b.name
  GROUP BY ALL
),
best AS (SELECT *, max(r) OVER (PARTITION BY date_time, name) AS top FROM pairs)
SELECT date_time, name, min(related) AS related, greatest(-1.0, least(1.0, any_value(top))) AS correlation
FROM best WHERE r >= top - 1e-9 GROUP BY date_time, name
