-- uses: stock_rows, subgroup_trends
SELECT
    oper_day, shop, goods_code, coalesce(is_new, 0) AS is_new,
    coalesce(average_trend, 0) AS average_trend, coalesce(trend_growth_rate, 0) AS trend_growth_rate
FROM stock_rows
LEFT JOIN (SELECT DISTINCT * FROM new_items) USING (oper_day, shop, goods_code_1c)
LEFT JOIN subgroup_trends USING (oper_day, subgroup)
