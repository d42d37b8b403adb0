-- uses: trend_history, response_days
SELECT trend_history.*, if(window_start < '2024-07-01', 1, 2) AS run_no
FROM trend_history LEFT JOIN response_days USING (keywords, trend_date)
