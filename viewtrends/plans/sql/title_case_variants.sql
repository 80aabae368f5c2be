WITH n AS (
  SELECT name, lower(name) AS folded, CAST(sum(n_view) AS BIGINT) AS n_view FROM daily_trends GROUP BY name
),
g AS (SELECT folded FROM n GROUP BY folded HAVING count(*) >= 2)
SELECT folded, name, n_view FROM n WHERE folded IN (SELECT folded FROM g)
