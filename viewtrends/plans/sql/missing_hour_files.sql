WITH span AS (
  SELECT unnest(generate_series(TIMESTAMP '2011-01-01 00:00:00', TIMESTAMP '2011-03-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start
),
present AS (
  SELECT DISTINCT date_trunc('hour', CASE WHEN regexp_full_match(file_name, 'pagecounts-[0-9]{8}-[0-9]{6}(\.gz)?') THEN try_strptime(substr(file_name, 12, 15), '%Y%m%d-%H%M%S') END) AS hour_start FROM hourly_lines
)
SELECT hour_start FROM span WHERE hour_start NOT IN (SELECT hour_start FROM present WHERE hour_start IS NOT NULL)
