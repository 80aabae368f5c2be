WITH pieces AS (
  SELECT name, list_transform(regexp_extract_all(name, '[^%]+|%[0-9A-Fa-f]{2}|%'),
         lambda p: CASE WHEN p LIKE '\%__' ESCAPE '\' AND length(p) = 3 THEN substr(p, 2, 2) ELSE hex(p) END) AS bytes
  FROM (SELECT DISTINCT name FROM daily_trends)
),
pages AS (SELECT name, coalesce(replace(TRY(decode(unhex(array_to_string(bytes, '')))), ' ', '_'), name) AS page FROM pieces)
SELECT d.date_time, p.page AS name, CAST(sum(coalesce(n_view, 0)) AS BIGINT) AS n_view, CAST(sum(coalesce(h00, 0)) AS BIGINT) AS h00, CAST(sum(coalesce(h01, 0)) AS BIGINT) AS h01, CAST(sum(coalesce(h02, 0)) AS BIGINT) AS h02, CAST(sum(coalesce(h03, 0)) AS BIGINT) AS h03, CAST(sum(coalesce(h04, 0)) AS BIGINT) AS h04, CAST(sum(coalesce(h05, 0)) AS BIGINT) AS h05, CAST(sum(coalesce(h06, 0)) AS BIGINT) AS h06, CAST(sum(coalesce(h07, 0)) AS BIGINT) AS h07, CAST(sum(coalesce(h08, 0)) AS BIGINT) AS h08, CAST(sum(coalesce(h09, 0)) AS BIGINT) AS h09, CAST(sum(coalesce(h10, 0)) AS BIGINT) AS h10, CAST(sum(coalesce(h11, 0)) AS BIGINT) AS h11, CAST(sum(coalesce(h12, 0)) AS BIGINT) AS h12, CAST(sum(coalesce(h13, 0)) AS BIGINT) AS h13, CAST(sum(coalesce(h14, 0)) AS BIGINT) AS h14, CAST(sum(coalesce(h15, 0)) AS BIGINT) AS h15, CAST(sum(coalesce(h16, 0)) AS BIGINT) AS h16, CAST(sum(coalesce(h17, 0)) AS BIGINT) AS h17, CAST(sum(coalesce(h18, 0)) AS BIGINT) AS h18, CAST(sum(coalesce(h19, 0)) AS BIGINT) AS h19, CAST(sum(coalesce(h20, 0)) AS BIGINT) AS h20, CAST(sum(coalesce(h21, 0)) AS BIGINT) AS h21, CAST(sum(coalesce(h22, 0)) AS BIGINT) AS h22, CAST(sum(coalesce(h23, 0)) AS BIGINT) AS h23, count(*) AS spellings
FROM daily_trends d JOIN pages p ON d.name = p.name GROUP BY d.date_time, p.page
