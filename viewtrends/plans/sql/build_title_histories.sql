SELECT name, CAST(sum(coalesce(n_view, 0)) AS BIGINT) AS n_view, first(date_time ORDER BY coalesce(n_view, 0) DESC, date_time) AS peak_day,
       list({'date_time': date_time, 'n_view': coalesce(n_view, 0)} ORDER BY date_time, coalesce(n_view, 0)) AS history
FROM daily_trends GROUP BY name
