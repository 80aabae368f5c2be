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
totals AS (
  SELECT ts AS hour_start, name, CAST(sum(n_view) AS BIGINT) AS n_view
  FROM kept
  WHERE NOT contains(name, ':') AND NOT contains(lower(name), 'wiki') AND length(name) > 3
  GROUP BY ALL
),
numbered AS (
  SELECT *, date_diff('day', DATE '1970-01-01', CAST(hour_start AS DATE)) * 24 + hour(hour_start) AS hour_no
  FROM totals
),
scored AS (
  SELECT hour_start, name, n_view,
         coalesce(sum(n_view) OVER (PARTITION BY name ORDER BY hour_no RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) / 24.0 AS prior_avg
  FROM numbered
),
ranked AS (
  SELECT *, n_view / (prior_avg + 1.0) AS spike,
         row_number() OVER (PARTITION BY hour_start ORDER BY n_view / (prior_avg + 1.0) DESC, name ASC) AS rank
  FROM scored WHERE n_view >= 1000
)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, name, n_view, CAST(prior_avg AS DOUBLE) AS prior_avg, CAST(spike AS DOUBLE) AS spike
FROM ranked WHERE rank <= 10
