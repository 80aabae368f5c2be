WITH nothing AS (SELECT * FROM daily_trends WHERE false),
built AS ({ingest_daily_trends daily_trends=nothing}),
covered AS (
  SELECT DISTINCT CAST(try_strptime(substr(file_name, 12, 15), '%Y%m%d-%H%M%S') AS DATE) AS date_time FROM hourly_lines
  WHERE regexp_full_match(file_name, 'pagecounts-[0-9]{8}-[0-9]{6}(\.gz)?')
),
stored AS ({dedupe_trailing_table}),
cells AS (
  SELECT date_time AS anchor, name, n_view, CAST(substr(cell, 2) AS INTEGER) AS lag, views
  FROM (UNPIVOT stored ON COLUMNS('^d[0-9][0-9]$') INTO NAME cell VALUE views)
),
told AS (
  SELECT anchor - lag AS date_time, name, views, 1 AS is_cell, anchor FROM cells
  UNION ALL
  SELECT anchor - 30, name, n_view - sum(views), 0, anchor FROM cells GROUP BY anchor, name, n_view HAVING count(*) = 30
),
days AS (
  SELECT date_time, name, first(views ORDER BY is_cell DESC, anchor DESC) AS views FROM told GROUP BY date_time, name
)
SELECT * FROM built
UNION ALL BY NAME
SELECT date_time, CAST(views AS BIGINT) AS n_view, name FROM days ANTI JOIN covered USING (date_time) WHERE views > 0
