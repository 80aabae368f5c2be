WITH m24_pages AS (
  SELECT * FROM (
    WITH cand AS (
  SELECT *, row_number() OVER (PARTITION BY date_time ORDER BY n_view DESC, name ASC) AS cand_no
  FROM daily_trends WHERE n_view IS NOT NULL
),
lab AS (
  SELECT *, (CASE WHEN name IN ('Main_Page', '404_error', 'Special:Random', 'Wikipedia:Hauptseite', 'Wikipedia:Portada', 'Special:AutoLogin', 'Spezial:Suche', 'Spezial:Search', 'Portal:Huvudsida', 'Spezial:Zuf%C3%A4llige_Seite', 'index.html', 'Wikipedia:P%C3%A1gina_principal', 'w/index.php', 'Special:Watchlist', 'Special:Search', 'Main20Page', 'Pagina_principale', 'A9diaAccueil_principal', 'Hauptseite', 'Hoofdpagina', 'C3B3wna', 'C3A1gina_principal', 'Accueil_principal', 'P%C3%A1gina_principal', 'Strona_g%C5%82%C3%B3wna', 'Search') OR length(name) < 3 OR regexp_matches(name, '^%[A-Z0-9]{2}') OR (CASE WHEN len(regexp_split_to_array(name, '[:/]')) <= 3 THEN regexp_split_to_array(name, '[:/]')[-1] ELSE regexp_split_to_array(name, '[:/]')[-2] || regexp_split_to_array(name, '[:/]')[-1] END) IN ('Main_Page', '404_error', 'Special:Random', 'Wikipedia:Hauptseite', 'Wikipedia:Portada', 'Special:AutoLogin', 'Spezial:Suche', 'Spezial:Search', 'Portal:Huvudsida', 'Spezial:Zuf%C3%A4llige_Seite', 'index.html', 'Wikipedia:P%C3%A1gina_principal', 'w/index.php', 'Special:Watchlist', 'Special:Search', 'Main20Page', 'Pagina_principale', 'A9diaAccueil_principal', 'Hauptseite', 'Hoofdpagina', 'C3B3wna', 'C3A1gina_principal', 'Accueil_principal', 'P%C3%A1gina_principal', 'Strona_g%C5%82%C3%B3wna', 'Search') OR regexp_matches((CASE WHEN len(regexp_split_to_array(name, '[:/]')) <= 3 THEN regexp_split_to_array(name, '[:/]')[-1] ELSE regexp_split_to_array(name, '[:/]')[-2] || regexp_split_to_array(name, '[:/]')[-1] END), '^%[A-Z0-9]{2}') THEN NULL ELSE (CASE WHEN len(regexp_split_to_array(name, '[:/]')) <= 3 THEN regexp_split_to_array(name, '[:/]')[-1] ELSE regexp_split_to_array(name, '[:/]')[-2] || regexp_split_to_array(name, '[:/]')[-1] END) END) AS label FROM cand WHERE cand_no <= 50
),
top AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date_time ORDER BY cand_no) AS INTEGER) AS rank
  FROM lab WHERE label IS NOT NULL
),
pages AS (SELECT * FROM top WHERE rank <= 10)
    SELECT date_time, rank, label, n_view, h00, h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23 FROM pages
  )
),
m24_pts AS (
  SELECT * FROM (
    WITH pages AS (SELECT date_time, rank, label, h00, h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23 FROM m24_pages)
    SELECT date_time, rank, 0 AS category, label AS grp, CAST(coalesce(h00, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 1 AS category, label AS grp, CAST(coalesce(h01, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 2 AS category, label AS grp, CAST(coalesce(h02, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 3 AS category, label AS grp, CAST(coalesce(h03, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 4 AS category, label AS grp, CAST(coalesce(h04, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 5 AS category, label AS grp, CAST(coalesce(h05, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 6 AS category, label AS grp, CAST(coalesce(h06, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 7 AS category, label AS grp, CAST(coalesce(h07, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 8 AS category, label AS grp, CAST(coalesce(h08, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 9 AS category, label AS grp, CAST(coalesce(h09, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 10 AS category, label AS grp, CAST(coalesce(h10, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 11 AS category, label AS grp, CAST(coalesce(h11, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 12 AS category, label AS grp, CAST(coalesce(h12, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 13 AS category, label AS grp, CAST(coalesce(h13, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 14 AS category, label AS grp, CAST(coalesce(h14, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 15 AS category, label AS grp, CAST(coalesce(h15, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 16 AS category, label AS grp, CAST(coalesce(h16, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 17 AS category, label AS grp, CAST(coalesce(h17, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 18 AS category, label AS grp, CAST(coalesce(h18, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 19 AS category, label AS grp, CAST(coalesce(h19, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 20 AS category, label AS grp, CAST(coalesce(h20, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 21 AS category, label AS grp, CAST(coalesce(h21, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 22 AS category, label AS grp, CAST(coalesce(h22, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 23 AS category, label AS grp, CAST(coalesce(h23, 0) AS BIGINT) AS measure FROM pages
  )
),
m24_lines AS (
  SELECT strftime(date_time, '%Y-%m-%d') || '/data24hours_piechart.csv' AS path, 1 AS line_no, 'category,measure' AS line FROM m24_pages GROUP BY date_time
  UNION ALL
  SELECT strftime(date_time, '%Y-%m-%d') || '/data24hours_piechart.csv', 2, 'All,' || CAST(sum(n_view) AS BIGINT) || '.0' FROM m24_pages GROUP BY date_time
  UNION ALL
  SELECT strftime(date_time, '%Y-%m-%d') || '/data24hours_piechart.csv', rank + 2, (CASE WHEN regexp_matches(label, '[,"\r\n]') THEN '"' || replace(label, '"', '""') || '"' ELSE label END) || ',' || n_view FROM m24_pages
  UNION ALL
  SELECT strftime(date_time, '%Y-%m-%d') || '/data24hours_linechart.csv', 1, 'category,group,measure' FROM m24_pages GROUP BY date_time
  UNION ALL
  SELECT strftime(date_time, '%Y-%m-%d') || '/data24hours_linechart.csv', category + 2, category || ',All,' || CAST(sum(measure) AS BIGINT) FROM m24_pts GROUP BY date_time, category
  UNION ALL
  SELECT strftime(date_time, '%Y-%m-%d') || '/data24hours_linechart.csv', rank * 24 + category + 2, category || ',' || (CASE WHEN regexp_matches(grp, '[,"\r\n]') THEN '"' || replace(grp, '"', '""') || '"' ELSE grp END) || ',' || measure FROM m24_pts
),
m30_pages AS (
  SELECT * FROM (
    WITH cand AS (
  SELECT *, row_number() OVER (PARTITION BY date_time ORDER BY n_view DESC, name ASC) AS cand_no
  FROM trailing_trends WHERE n_view IS NOT NULL
),
lab AS (
  SELECT *, (CASE WHEN name IN ('Main_Page', '404_error', 'Special:Random', 'Wikipedia:Hauptseite', 'Wikipedia:Portada', 'Special:AutoLogin', 'Spezial:Suche', 'Spezial:Search', 'Portal:Huvudsida', 'Spezial:Zuf%C3%A4llige_Seite', 'index.html', 'Wikipedia:P%C3%A1gina_principal', 'w/index.php', 'Special:Watchlist', 'Special:Search', 'Main20Page', 'Pagina_principale', 'A9diaAccueil_principal', 'Hauptseite', 'Hoofdpagina', 'C3B3wna', 'C3A1gina_principal', 'Accueil_principal', 'P%C3%A1gina_principal', 'Strona_g%C5%82%C3%B3wna', 'Search') OR length(name) < 3 OR regexp_matches(name, '^%[A-Z0-9]{2}') OR (CASE WHEN len(regexp_split_to_array(name, '[:/]')) <= 3 THEN regexp_split_to_array(name, '[:/]')[-1] ELSE regexp_split_to_array(name, '[:/]')[-2] || regexp_split_to_array(name, '[:/]')[-1] END) IN ('Main_Page', '404_error', 'Special:Random', 'Wikipedia:Hauptseite', 'Wikipedia:Portada', 'Special:AutoLogin', 'Spezial:Suche', 'Spezial:Search', 'Portal:Huvudsida', 'Spezial:Zuf%C3%A4llige_Seite', 'index.html', 'Wikipedia:P%C3%A1gina_principal', 'w/index.php', 'Special:Watchlist', 'Special:Search', 'Main20Page', 'Pagina_principale', 'A9diaAccueil_principal', 'Hauptseite', 'Hoofdpagina', 'C3B3wna', 'C3A1gina_principal', 'Accueil_principal', 'P%C3%A1gina_principal', 'Strona_g%C5%82%C3%B3wna', 'Search') OR regexp_matches((CASE WHEN len(regexp_split_to_array(name, '[:/]')) <= 3 THEN regexp_split_to_array(name, '[:/]')[-1] ELSE regexp_split_to_array(name, '[:/]')[-2] || regexp_split_to_array(name, '[:/]')[-1] END), '^%[A-Z0-9]{2}') THEN NULL ELSE (CASE WHEN len(regexp_split_to_array(name, '[:/]')) <= 3 THEN regexp_split_to_array(name, '[:/]')[-1] ELSE regexp_split_to_array(name, '[:/]')[-2] || regexp_split_to_array(name, '[:/]')[-1] END) END) AS label FROM cand WHERE cand_no <= 50
),
top AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date_time ORDER BY cand_no) AS INTEGER) AS rank
  FROM lab WHERE label IS NOT NULL
),
pages AS (SELECT * FROM top WHERE rank <= 10)
    SELECT date_time, rank, label, n_view, d00, d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16, d17, d18, d19, d20, d21, d22, d23, d24, d25, d26, d27, d28, d29 FROM pages
  )
),
m30_pts AS (
  SELECT * FROM (
    WITH pages AS (SELECT date_time, rank, label, d00, d01, d02, d03, d04, d05, d06, d07, d08, d09, d10, d11, d12, d13, d14, d15, d16, d17, d18, d19, d20, d21, d22, d23, d24, d25, d26, d27, d28, d29 FROM m30_pages)
    SELECT date_time, rank, 0 AS category, label AS grp, CAST(coalesce(d00, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 1 AS category, label AS grp, CAST(coalesce(d01, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 2 AS category, label AS grp, CAST(coalesce(d02, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 3 AS category, label AS grp, CAST(coalesce(d03, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 4 AS category, label AS grp, CAST(coalesce(d04, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 5 AS category, label AS grp, CAST(coalesce(d05, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 6 AS category, label AS grp, CAST(coalesce(d06, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 7 AS category, label AS grp, CAST(coalesce(d07, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 8 AS category, label AS grp, CAST(coalesce(d08, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 9 AS category, label AS grp, CAST(coalesce(d09, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 10 AS category, label AS grp, CAST(coalesce(d10, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 11 AS category, label AS grp, CAST(coalesce(d11, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 12 AS category, label AS grp, CAST(coalesce(d12, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 13 AS category, label AS grp, CAST(coalesce(d13, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 14 AS category, label AS grp, CAST(coalesce(d14, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 15 AS category, label AS grp, CAST(coalesce(d15, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 16 AS category, label AS grp, CAST(coalesce(d16, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 17 AS category, label AS grp, CAST(coalesce(d17, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 18 AS category, label AS grp, CAST(coalesce(d18, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 19 AS category, label AS grp, CAST(coalesce(d19, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 20 AS category, label AS grp, CAST(coalesce(d20, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 21 AS category, label AS grp, CAST(coalesce(d21, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 22 AS category, label AS grp, CAST(coalesce(d22, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 23 AS category, label AS grp, CAST(coalesce(d23, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 24 AS category, label AS grp, CAST(coalesce(d24, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 25 AS category, label AS grp, CAST(coalesce(d25, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 26 AS category, label AS grp, CAST(coalesce(d26, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 27 AS category, label AS grp, CAST(coalesce(d27, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 28 AS category, label AS grp, CAST(coalesce(d28, 0) AS BIGINT) AS measure FROM pages
  UNION ALL SELECT date_time, rank, 29 AS category, label AS grp, CAST(coalesce(d29, 0) AS BIGINT) AS measure FROM pages
  )
),
m30_lines AS (
  SELECT strftime(date_time, '%Y-%m-%d') || '/data30days_piechart.csv' AS path, 1 AS line_no, 'category,measure' AS line FROM m30_pages GROUP BY date_time
  UNION ALL
  SELECT strftime(date_time, '%Y-%m-%d') || '/data30days_piechart.csv', 2, 'All,' || CAST(sum(n_view) AS BIGINT) || '.0' FROM m30_pages GROUP BY date_time
  UNION ALL
  SELECT strftime(date_time, '%Y-%m-%d') || '/data30days_piechart.csv', rank + 2, (CASE WHEN regexp_matches(label, '[,"\r\n]') THEN '"' || replace(label, '"', '""') || '"' ELSE label END) || ',' || n_view FROM m30_pages
  UNION ALL
  SELECT strftime(date_time, '%Y-%m-%d') || '/data30days_linechart.csv', 1, 'category,group,measure' FROM m30_pages GROUP BY date_time
  UNION ALL
  SELECT strftime(date_time, '%Y-%m-%d') || '/data30days_linechart.csv', category + 2, category || ',All,' || CAST(sum(measure) AS BIGINT) FROM m30_pts GROUP BY date_time, category
  UNION ALL
  SELECT strftime(date_time, '%Y-%m-%d') || '/data30days_linechart.csv', rank * 30 + category + 2, category || ',' || (CASE WHEN regexp_matches(grp, '[,"\r\n]') THEN '"' || replace(grp, '"', '""') || '"' ELSE grp END) || ',' || measure FROM m30_pts
)
SELECT path, CAST(line_no AS INTEGER) AS line_no, line FROM m24_lines
UNION ALL
SELECT path, CAST(line_no AS INTEGER) AS line_no, line FROM m30_lines
