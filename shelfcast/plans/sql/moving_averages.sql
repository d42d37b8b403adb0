-- uses: stock_rows
SELECT
    oper_day, shop, goods_code,
    round_even(avg(sales) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) / 1000 AS all_sales_count_ma_7,
    round_even(avg(sales) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) / 1000 AS all_sales_count_ma_30,
    round_even(avg(known_price) OVER (series ROWS 6 PRECEDING), 0) / 1000 AS price_ma_7,
    round_even(avg(known_price) OVER (series ROWS 29 PRECEDING), 0) / 1000 AS price_ma_30
FROM (
    SELECT *, (all_sales_count * 1000)::BIGINT AS sales, nullif(price * 1000, 0)::BIGINT AS known_price
    FROM stock_rows
)
WINDOW series AS (PARTITION BY shop, goods_code ORDER BY oper_day)
