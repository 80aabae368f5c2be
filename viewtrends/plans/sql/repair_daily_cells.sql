SELECT date_time, n_view, name, coalesce(h00, 0) AS h00, coalesce(h01, 0) AS h01, coalesce(h02, 0) AS h02, coalesce(h03, 0) AS h03, coalesce(h04, 0) AS h04, coalesce(h05, 0) AS h05, coalesce(h06, 0) AS h06, coalesce(h07, 0) AS h07, coalesce(h08, 0) AS h08, coalesce(h09, 0) AS h09, coalesce(h10, 0) AS h10, coalesce(h11, 0) AS h11, coalesce(h12, 0) AS h12, coalesce(h13, 0) AS h13, coalesce(h14, 0) AS h14, coalesce(h15, 0) AS h15, coalesce(h16, 0) AS h16, coalesce(h17, 0) AS h17, coalesce(h18, 0) AS h18, coalesce(h19, 0) AS h19, coalesce(h20, 0) AS h20, coalesce(h21, 0) AS h21, coalesce(h22, 0) AS h22, coalesce(h23, 0) AS h23 FROM daily_trends
