WITH totals AS (
  SELECT name, CAST(sum(coalesce(n_view, 0)) AS BIGINT) AS n_view FROM daily_trends WHERE name <> '' GROUP BY name
),
lengths AS (SELECT name, n_view, unnest(range(1, length(name) + 1)) AS typed FROM totals),
texts AS (SELECT name, n_view, typed, substring(name, 1, typed) AS prefix FROM lengths),
several AS (SELECT prefix FROM texts GROUP BY prefix HAVING count(*) > 1)
SELECT prefix, CAST(row_number() OVER (PARTITION BY prefix ORDER BY n_view DESC, name) AS INTEGER) AS rank, name, n_view
FROM texts WHERE typed = 1 OR substring(name, 1, typed - 1) IN (SELECT prefix FROM several)
QUALIFY rank <= 10
