WITH dd AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY date_time, name ORDER BY n_view DESC) AS pick FROM trailing_trends
  ) WHERE pick = 1
),
pairs AS (
  SELECT c.date_time, c.name, 1 AS lag, c.d01 AS value, p.d00 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 2 AS lag, c.d02 AS value, p.d01 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 3 AS lag, c.d03 AS value, p.d02 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 4 AS lag, c.d04 AS value, p.d03 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 5 AS lag, c.d05 AS value, p.d04 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 6 AS lag, c.d06 AS value, p.d05 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 7 AS lag, c.d07 AS value, p.d06 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 8 AS lag, c.d08 AS value, p.d07 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 9 AS lag, c.d09 AS value, p.d08 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 10 AS lag, c.d10 AS value, p.d09 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 11 AS lag, c.d11 AS value, p.d10 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 12 AS lag, c.d12 AS value, p.d11 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 13 AS lag, c.d13 AS value, p.d12 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 14 AS lag, c.d14 AS value, p.d13 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 15 AS lag, c.d15 AS value, p.d14 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 16 AS lag, c.d16 AS value, p.d15 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 17 AS lag, c.d17 AS value, p.d16 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 18 AS lag, c.d18 AS value, p.d17 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 19 AS lag, c.d19 AS value, p.d18 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 20 AS lag, c.d20 AS value, p.d19 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 21 AS lag, c.d21 AS value, p.d20 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 22 AS lag, c.d22 AS value, p.d21 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 23 AS lag, c.d23 AS value, p.d22 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 24 AS lag, c.d24 AS value, p.d23 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 25 AS lag, c.d25 AS value, p.d24 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 26 AS lag, c.d26 AS value, p.d25 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 27 AS lag, c.d27 AS value, p.d26 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 28 AS lag, c.d28 AS value, p.d27 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
  UNION ALL SELECT c.date_time, c.name, 29 AS lag, c.d29 AS value, p.d28 AS previous_value FROM dd c JOIN dd p ON p.name = c.name AND p.date_time = c.date_time - INTERVAL 1 DAY
)
SELECT date_time, name, CAST(lag AS INTEGER) AS lag, value, previous_value FROM pairs WHERE value IS DISTINCT FROM previous_value
