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
kept AS (
  SELECT * FROM good WHERE n_view > 10
)
SELECT CAST(ts AS DATE) AS date_time, CAST(sum(n_view) AS BIGINT) AS n_view, name,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 0), 0) AS BIGINT) AS h00,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 1), 0) AS BIGINT) AS h01,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 2), 0) AS BIGINT) AS h02,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 3), 0) AS BIGINT) AS h03,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 4), 0) AS BIGINT) AS h04,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 5), 0) AS BIGINT) AS h05,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 6), 0) AS BIGINT) AS h06,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 7), 0) AS BIGINT) AS h07,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 8), 0) AS BIGINT) AS h08,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 9), 0) AS BIGINT) AS h09,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 10), 0) AS BIGINT) AS h10,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 11), 0) AS BIGINT) AS h11,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 12), 0) AS BIGINT) AS h12,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 13), 0) AS BIGINT) AS h13,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 14), 0) AS BIGINT) AS h14,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 15), 0) AS BIGINT) AS h15,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 16), 0) AS BIGINT) AS h16,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 17), 0) AS BIGINT) AS h17,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 18), 0) AS BIGINT) AS h18,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 19), 0) AS BIGINT) AS h19,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 20), 0) AS BIGINT) AS h20,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 21), 0) AS BIGINT) AS h21,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 22), 0) AS BIGINT) AS h22,
       CAST(coalesce(sum(n_view) FILTER (WHERE hour(ts) = 23), 0) AS BIGINT) AS h23
FROM kept GROUP BY CAST(ts AS DATE), name
