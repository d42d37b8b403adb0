-- uses: stock_rows, repaired_prices, stock_row_measures, price_levels, calendar_flags
-- uses: rates_and_weather, novelty_and_trends, panel_sales
SELECT
    oper_day, shop, stock_rows.goods_code_1c, goods_code, subgroup, goods_group, category,
    repaired_prices.price, stock_row_measures.stock, all_sales_count::DOUBLE AS all_sales_count,
    all_returns_count::DOUBLE AS all_returns_count, all_sales_amount::DOUBLE AS all_sales_amount,
    year, month, day_of_month, day_of_week, category_avg_price, price_level,
    is_sell, sell_ratio, sold_out, returns_rate, currency_rate, temperature, prcp,
    holiday, pre_holiday, is_working_day, weekend, is_new, average_trend, trend_growth_rate,
    avg_price, till_count, action_type, amount, discount_value, action_amount, action_count, action_avg_price
FROM stock_rows
JOIN repaired_prices USING (oper_day, shop, goods_code)
JOIN stock_row_measures USING (oper_day, shop, goods_code)
JOIN price_levels USING (oper_day, shop, goods_code)
JOIN calendar_flags USING (oper_day, shop, goods_code)
JOIN rates_and_weather USING (oper_day, shop, goods_code)
JOIN novelty_and_trends USING (oper_day, shop, goods_code)
JOIN panel_sales USING (oper_day, shop, goods_code)
