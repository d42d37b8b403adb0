-- uses: trend_history
SELECT subgroup, keywords, trend_date AS oper_day, average_trend, trend_growth_rate
FROM (SELECT DISTINCT * FROM keyword_groups) LEFT JOIN trend_history USING (keywords)
