WITH u AS (
  SELECT date_time, name, CAST(substr(cell, 2, 2) AS INTEGER) AS i, v
  FROM (UNPIVOT (SELECT date_time, name, h00, h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23 FROM daily_trends) ON h00, h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23 INTO NAME cell VALUE v)
  WHERE v IS NOT NULL
),
p AS (
  SELECT date_time, name, first(i ORDER BY v DESC, i ASC) AS peak_hour, max(v) AS peak_views FROM u GROUP BY date_time, name
)
SELECT d.date_time, d.name, CAST(p.peak_hour AS INTEGER) AS peak_hour, CAST(p.peak_views AS BIGINT) AS peak_views
FROM daily_trends d LEFT JOIN p ON d.date_time = p.date_time AND d.name = p.name
