WITH loaded AS ({ingest_daily_trends}),
ranked AS ({backfill_trailing_trends daily_trends=loaded})
SELECT 'trends_24hours' AS table_name, date_time, count(*) AS titles, CAST(sum(n_view) AS BIGINT) AS n_view FROM loaded GROUP BY date_time
UNION ALL
SELECT 'trends_30days', date_time, count(*), CAST(sum(n_view) AS BIGINT) FROM ranked GROUP BY date_time
