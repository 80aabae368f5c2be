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
pages AS (SELECT * FROM top WHERE rank <= 10),
pts AS (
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
SELECT date_time, 0 AS rank, true AS is_total, CAST(category AS INTEGER) AS category, 'All' AS "group", CAST(sum(measure) AS BIGINT) AS measure
FROM pts GROUP BY date_time, category
UNION ALL
SELECT date_time, rank, false AS is_total, CAST(category AS INTEGER) AS category, grp AS "group", measure FROM pts
