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
),
hours AS (SELECT DISTINCT date_trunc('hour', ts) AS hour_start FROM parsed),
per_hour AS (SELECT date_trunc('hour', ts) AS hr, name, sum(n_view) AS n FROM kept GROUP BY ALL),
totals AS (
  SELECT hour_start, name, CAST(sum(n) AS BIGINT) AS n_view
  FROM per_hour JOIN hours ON hr BETWEEN hour_start - INTERVAL 23 HOUR AND hour_start GROUP BY ALL
),
cand AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY n_view DESC, name) AS cand_no FROM totals),
names AS (SELECT DISTINCT name FROM cand WHERE cand_no <= 50),
labels AS ({title_labels daily_trends=names}),
ranked AS (
  SELECT c.hour_start, row_number() OVER (PARTITION BY c.hour_start ORDER BY cand_no) AS rank, c.name, l.label, c.n_view
  FROM cand c JOIN labels l ON c.name = l.name WHERE cand_no <= 50 AND l.kept
)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, name, label, n_view FROM ranked WHERE rank <= 10
