WITH dd AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY date_time, name ORDER BY n_view DESC) AS pick FROM trailing_trends
  ) WHERE pick = 1
),
r AS (SELECT date_time, name, n_view, CAST(row_number() OVER (PARTITION BY date_time ORDER BY n_view DESC, name ASC) AS INTEGER) AS rank FROM dd),
f AS (SELECT name, min(date_time) AS first_anchor, count(*) AS anchors FROM r WHERE name IS NOT NULL GROUP BY name)
SELECT f.name, f.first_anchor, r.rank, CAST(r.n_view AS BIGINT) AS n_view, CAST(f.anchors AS BIGINT) AS anchors
FROM f JOIN r ON r.name = f.name AND r.date_time = f.first_anchor
