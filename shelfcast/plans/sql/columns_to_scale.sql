-- uses: prepared_panel
-- The keys of the prepared rows, and the 36 features that are scaled.
SELECT
    oper_day, shop, goods_code_1c, goods_code,
    price, all_sales_count, all_sales_amount, category_avg_price, price_level, sell_ratio, currency_rate,
    temperature, prcp, average_trend, avg_price, till_count, amount, discount_value,
    action_amount, action_count, action_avg_price,
    COLUMNS('_ma_|^(till_count|all_sales_count|price|currency_rate|average_trend)_lag|^(till_count|price)_growth'),
    day_inflation
FROM prepared_panel
