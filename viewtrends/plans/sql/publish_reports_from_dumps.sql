WITH loaded AS ({ingest_daily_trends}),
ranked AS ({backfill_trailing_trends daily_trends=loaded})
SELECT * FROM ({export_report_csv daily_trends=loaded trailing_trends=ranked})
