-- uses: stock_rows
SELECT
    shop, goods_code_1c, count(*) AS row_count, min(oper_day) AS first_day, max(oper_day) AS last_day,
    coalesce(sum(all_sales_count), 0)::DOUBLE AS all_sales_count
FROM stock_rows
GROUP BY shop, goods_code_1c
HAVING count(nullif(price, 0)) = 0
