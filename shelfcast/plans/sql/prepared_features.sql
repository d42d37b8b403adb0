-- uses: prepared_panel
SELECT
    oper_day, shop, goods_code, price, stock, all_sales_count, price_level, currency_rate,
    till_count, action_type, amount, discount_value, action_amount, action_count, action_avg_price,
    COLUMNS('_(ma|lag|growth_rate)_[0-9]+$'), day_inflation
FROM prepared_panel
