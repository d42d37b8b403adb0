-- uses: stock_rows
SELECT
    oper_day, shop, goods_code, min(oper_day) OVER run AS first_day, list(price::DOUBLE) OVER run AS prices,
    list(sales_before::DOUBLE) OVER run AS previous_sales, if(all_sales_count > 0, 1, 0) AS is_sell
FROM (
    SELECT *, lag(all_sales_count) OVER (PARTITION BY shop, goods_code ORDER BY oper_day) AS sales_before
    FROM stock_rows
)
WINDOW run AS (PARTITION BY shop, goods_code ORDER BY oper_day ROWS 29 PRECEDING)
QUALIFY count(*) OVER run = 30
