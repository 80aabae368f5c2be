SELECT name, (CASE WHEN name IN ('Main_Page', '404_error', 'Special:Random', 'Wikipedia:Hauptseite', 'Wikipedia:Portada', 'Special:AutoLogin', 'Spezial:Suche', 'Spezial:Search', 'Portal:Huvudsida', 'Spezial:Zuf%C3%A4llige_Seite', 'index.html', 'Wikipedia:P%C3%A1gina_principal', 'w/index.php', 'Special:Watchlist', 'Special:Search', 'Main20Page', 'Pagina_principale', 'A9diaAccueil_principal', 'Hauptseite', 'Hoofdpagina', 'C3B3wna', 'C3A1gina_principal', 'Accueil_principal', 'P%C3%A1gina_principal', 'Strona_g%C5%82%C3%B3wna', 'Search') OR length(name) < 3 OR regexp_matches(name, '^%[A-Z0-9]{2}') OR (CASE WHEN len(regexp_split_to_array(name, '[:/]')) <= 3 THEN regexp_split_to_array(name, '[:/]')[-1] ELSE regexp_split_to_array(name, '[:/]')[-2] || regexp_split_to_array(name, '[:/]')[-1] END) IN ('Main_Page', '404_error', 'Special:Random', 'Wikipedia:Hauptseite', 'Wikipedia:Portada', 'Special:AutoLogin', 'Spezial:Suche', 'Spezial:Search', 'Portal:Huvudsida', 'Spezial:Zuf%C3%A4llige_Seite', 'index.html', 'Wikipedia:P%C3%A1gina_principal', 'w/index.php', 'Special:Watchlist', 'Special:Search', 'Main20Page', 'Pagina_principale', 'A9diaAccueil_principal', 'Hauptseite', 'Hoofdpagina', 'C3B3wna', 'C3A1gina_principal', 'Accueil_principal', 'P%C3%A1gina_principal', 'Strona_g%C5%82%C3%B3wna', 'Search') OR regexp_matches((CASE WHEN len(regexp_split_to_array(name, '[:/]')) <= 3 THEN regexp_split_to_array(name, '[:/]')[-1] ELSE regexp_split_to_array(name, '[:/]')[-2] || regexp_split_to_array(name, '[:/]')[-1] END), '^%[A-Z0-9]{2}') THEN NULL ELSE (CASE WHEN len(regexp_split_to_array(name, '[:/]')) <= 3 THEN regexp_split_to_array(name, '[:/]')[-1] ELSE regexp_split_to_array(name, '[:/]')[-2] || regexp_split_to_array(name, '[:/]')[-1] END) END) AS label, (CASE WHEN name IN ('Main_Page', '404_error', 'Special:Random', 'Wikipedia:Hauptseite', 'Wikipedia:Portada', 'Special:AutoLogin', 'Spezial:Suche', 'Spezial:Search', 'Portal:Huvudsida', 'Spezial:Zuf%C3%A4llige_Seite', 'index.html', 'Wikipedia:P%C3%A1gina_principal', 'w/index.php', 'Special:Watchlist', 'Special:Search', 'Main20Page', 'Pagina_principale', 'A9diaAccueil_principal', 'Hauptseite', 'Hoofdpagina', 'C3B3wna', 'C3A1gina_principal', 'Accueil_principal', 'P%C3%A1gina_principal', 'Strona_g%C5%82%C3%B3wna', 'Search') OR length(name) < 3 OR regexp_matches(name, '^%[A-Z0-9]{2}') OR (CASE WHEN len(regexp_split_to_array(name, '[:/]')) <= 3 THEN regexp_split_to_array(name, '[:/]')[-1] ELSE regexp_split_to_array(name, '[:/]')[-2] || regexp_split_to_array(name, '[:/]')[-1] END) IN ('Main_Page', '404_error', 'Special:Random', 'Wikipedia:Hauptseite', 'Wikipedia:Portada', 'Special:AutoLogin', 'Spezial:Suche', 'Spezial:Search', 'Portal:Huvudsida', 'Spezial:Zuf%C3%A4llige_Seite', 'index.html', 'Wikipedia:P%C3%A1gina_principal', 'w/index.php', 'Special:Watchlist', 'Special:Search', 'Main20Page', 'Pagina_principale', 'A9diaAccueil_principal', 'Hauptseite', 'Hoofdpagina', 'C3B3wna', 'C3A1gina_principal', 'Accueil_principal', 'P%C3%A1gina_principal', 'Strona_g%C5%82%C3%B3wna', 'Search') OR regexp_matches((CASE WHEN len(regexp_split_to_array(name, '[:/]')) <= 3 THEN regexp_split_to_array(name, '[:/]')[-1] ELSE regexp_split_to_array(name, '[:/]')[-2] || regexp_split_to_array(name, '[:/]')[-1] END), '^%[A-Z0-9]{2}') THEN NULL ELSE (CASE WHEN len(regexp_split_to_array(name, '[:/]')) <= 3 THEN regexp_split_to_array(name, '[:/]')[-1] ELSE regexp_split_to_array(name, '[:/]')[-2] || regexp_split_to_array(name, '[:/]')[-1] END) END) IS NOT NULL AS kept
FROM (SELECT DISTINCT name FROM daily_trends)
