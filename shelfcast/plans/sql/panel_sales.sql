-- uses: repaired_prices, daily_sales
SELECT
    oper_day, shop, goods_code, goods_code_1c, coalesce(nullif(avg_price, 0), price) AS avg_price,
    coalesce(till_count, 0) AS till_count, action_type, amount, discount_value,
    action_amount, action_count, action_avg_price
FROM repaired_prices LEFT JOIN daily_sales USING (oper_day, shop, goods_code_1c)
