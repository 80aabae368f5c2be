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
SELECT date_time, 0 AS rank, true AS is_total, 'All' AS category, CAST(sum(n_view) AS BIGINT) AS measure FROM pages GROUP BY date_time
UNION ALL
SELECT date_time, rank, false AS is_total, label AS category, n_view AS measure FROM pages
