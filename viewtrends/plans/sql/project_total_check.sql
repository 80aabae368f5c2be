WITH latest AS (
  SELECT file_name, max(file_modification_time) AS m FROM hourly_lines GROUP BY file_name
),
dump AS (
  SELECT h.file_name, h.line, string_split(h.line, ' ') AS f,
         CASE WHEN regexp_full_match(h.file_name, 'pagecounts-[0-9]{8}-[0-9]{6}(\.gz)?') THEN try_strptime(substr(h.file_name, 12, 15), '%Y%m%d-%H%M%S') END AS ts
  FROM hourly_lines h JOIN latest l ON h.file_name = l.file_name AND h.file_modification_time = l.m
),
parsed AS (
  SELECT * FROM dump WHERE ts IS NOT NULL
),
good AS (
  SELECT file_name, ts, f[1] AS project, f[2] AS name, CAST(f[3] AS BIGINT) AS n_view,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS bytes
  FROM parsed WHERE (len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
),
totals AS (
  SELECT h.*, string_split(h.line, ' ') AS f,
         CASE WHEN regexp_full_match(h.file_name, 'projectcounts-[0-9]{8}-[0-9]{6}(\.gz)?') THEN try_strptime(substr(h.file_name, 15, 15), '%Y%m%d-%H%M%S') END AS ts
  FROM hourly_lines h JOIN latest l ON h.file_name = l.file_name AND h.file_modification_time = l.m
),
published AS (
  SELECT date_trunc('hour', ts) AS hour_start, f[1] AS project, max(TRY_CAST(f[3] AS BIGINT)) AS published_views
  FROM totals WHERE ts IS NOT NULL AND len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
  GROUP BY ALL
),
counted AS (SELECT date_trunc('hour', ts) AS hour_start, project, CAST(sum(n_view) AS BIGINT) AS views FROM good GROUP BY ALL),
dumps AS (SELECT DISTINCT date_trunc('hour', ts) AS hour_start FROM parsed)
SELECT p.hour_start, p.project, p.published_views, coalesce(c.views, 0) AS counted_views,
       p.hour_start IN (SELECT hour_start FROM dumps) AS has_dump, p.published_views - coalesce(c.views, 0) AS lost_views
FROM published p LEFT JOIN counted c ON p.hour_start = c.hour_start AND p.project = c.project
