WITH lines AS (
  SELECT file_name, file_modification_time, f, (len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL) AS good, TRY_CAST(f[3] AS BIGINT) AS c
  FROM (SELECT *, string_split(line, ' ') AS f FROM hourly_lines)
),
d AS (
  SELECT file_name, file_modification_time, count(*) AS lines,
         count(*) FILTER (WHERE good) AS good_lines,
         count(*) FILTER (WHERE good AND c > 10) AS kept_lines,
         CAST(coalesce(sum(c) FILTER (WHERE good AND c > 10), 0) AS BIGINT) AS kept_views
  FROM lines GROUP BY file_name, file_modification_time
),
s AS (
  SELECT *, CASE WHEN regexp_full_match(file_name, 'pagecounts-[0-9]{8}-[0-9]{6}(\.gz)?') THEN try_strptime(substr(file_name, 12, 15), '%Y%m%d-%H%M%S') END AS stamp FROM d
)
SELECT file_name, file_modification_time, stamp IS NOT NULL AS is_dump, stamp,
       file_modification_time = max(file_modification_time) OVER (PARTITION BY file_name) AS is_latest,
       lines, good_lines, lines - good_lines AS bad_lines, kept_lines, kept_views,
       CASE WHEN stamp IS NOT NULL THEN CAST(floor((epoch_us(file_modification_time) - epoch_us(stamp) - 3600000000) / 60000000.0) AS BIGINT) END AS late_minutes
FROM s
