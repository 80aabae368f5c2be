WITH rows AS (
  SELECT path, line_no, line,
         CAST(regexp_extract(path, '^([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS date_time,
         regexp_extract(path, '/data(24hours|30days)_', 1) AS mode,
         regexp_extract(path, '_(piechart|linechart)\.csv$', 1) AS kind,
         CAST(line_no - 1 AS INTEGER) AS position
  FROM report_csv_lines
  WHERE regexp_full_match(path, '[0-9]{4}-[0-9]{2}-[0-9]{2}/data(24hours|30days)_(piechart|linechart)\.csv') AND line_no >= 2
),
pie AS (
  SELECT *, (CASE WHEN starts_with(regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*),(.*)$', 1), '"') THEN replace(substr(regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*),(.*)$', 1), 2, length(regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*),(.*)$', 1)) - 2), '""', '"') ELSE regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*),(.*)$', 1) END) AS label,
         CAST(floor(CAST(trim(regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*),(.*)$', 2)) AS DECIMAL(38,6))) AS BIGINT) AS measure,
         position = 1 AS is_total
  FROM rows WHERE kind = 'piechart'
),
series AS (
  SELECT *, regexp_extract(line, '^([^,]*),("(?:[^"]|"")*"|[^,]*),(.*)$', 1) AS bucket_text,
         CAST(regexp_extract(line, '^([^,]*),("(?:[^"]|"")*"|[^,]*),(.*)$', 1) AS INTEGER) AS bucket,
         (CASE WHEN starts_with(regexp_extract(line, '^([^,]*),("(?:[^"]|"")*"|[^,]*),(.*)$', 2), '"') THEN replace(substr(regexp_extract(line, '^([^,]*),("(?:[^"]|"")*"|[^,]*),(.*)$', 2), 2, length(regexp_extract(line, '^([^,]*),("(?:[^"]|"")*"|[^,]*),(.*)$', 2)) - 2), '""', '"') ELSE regexp_extract(line, '^([^,]*),("(?:[^"]|"")*"|[^,]*),(.*)$', 2) END) AS label,
         CAST(floor(CAST(trim(regexp_extract(line, '^([^,]*),("(?:[^"]|"")*"|[^,]*),(.*)$', 3)) AS DECIMAL(38,6))) AS BIGINT) AS measure,
         CAST(floor((position - 1) / CASE WHEN mode = '24hours' THEN 24 ELSE 30 END) AS INTEGER) AS series_no
  FROM rows WHERE kind = 'linechart'
)
SELECT path, CAST(line_no AS INTEGER) AS line_no, label || ': ' || format('{:,}', measure) AS text FROM pie
UNION ALL
SELECT path, CAST(line_no AS INTEGER) AS line_no,
       bucket_text || CASE WHEN mode = '24hours' THEN 'h: ' ELSE ': ' END || format('{:,}', measure) AS text
FROM series
