SELECT h.file_name, h.file_modification_time, h.line
FROM hourly_lines h
JOIN (SELECT file_name, max(file_modification_time) AS m FROM hourly_lines GROUP BY file_name) l
  ON h.file_name = l.file_name AND h.file_modification_time = l.m
