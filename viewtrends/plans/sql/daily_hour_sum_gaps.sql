WITH s AS (
  SELECT date_time, name, n_view, CAST(coalesce(h00, 0) + coalesce(h01, 0) + coalesce(h02, 0) + coalesce(h03, 0) + coalesce(h04, 0) + coalesce(h05, 0) + coalesce(h06, 0) + coalesce(h07, 0) + coalesce(h08, 0) + coalesce(h09, 0) + coalesce(h10, 0) + coalesce(h11, 0) + coalesce(h12, 0) + coalesce(h13, 0) + coalesce(h14, 0) + coalesce(h15, 0) + coalesce(h16, 0) + coalesce(h17, 0) + coalesce(h18, 0) + coalesce(h19, 0) + coalesce(h20, 0) + coalesce(h21, 0) + coalesce(h22, 0) + coalesce(h23, 0) AS BIGINT) AS hour_sum, CAST(CAST(h00 IS NULL AS INTEGER) + CAST(h01 IS NULL AS INTEGER) + CAST(h02 IS NULL AS INTEGER) + CAST(h03 IS NULL AS INTEGER) + CAST(h04 IS NULL AS INTEGER) + CAST(h05 IS NULL AS INTEGER) + CAST(h06 IS NULL AS INTEGER) + CAST(h07 IS NULL AS INTEGER) + CAST(h08 IS NULL AS INTEGER) + CAST(h09 IS NULL AS INTEGER) + CAST(h10 IS NULL AS INTEGER) + CAST(h11 IS NULL AS INTEGER) + CAST(h12 IS NULL AS INTEGER) + CAST(h13 IS NULL AS INTEGER) + CAST(h14 IS NULL AS INTEGER) + CAST(h15 IS NULL AS INTEGER) + CAST(h16 IS NULL AS INTEGER) + CAST(h17 IS NULL AS INTEGER) + CAST(h18 IS NULL AS INTEGER) + CAST(h19 IS NULL AS INTEGER) + CAST(h20 IS NULL AS INTEGER) + CAST(h21 IS NULL AS INTEGER) + CAST(h22 IS NULL AS INTEGER) + CAST(h23 IS NULL AS INTEGER) AS INTEGER) AS null_cells
  FROM daily_trends WHERE n_view IS NOT NULL
)
SELECT date_time, name, n_view, hour_sum, n_view - hour_sum AS gap, null_cells FROM s WHERE hour_sum <> n_view
