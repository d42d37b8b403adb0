-- uses: stock_rows
SELECT oper_day, shop, goods_code, [
    lag(sales, 1) OVER series, lag(sales, 2) OVER series, lag(sales, 7) OVER series, lag(sales, 14) OVER series,
    lag(sales, 30) OVER series, lead(sales, 1) OVER series, lead(sales, 7) OVER series
] AS shifted
FROM (SELECT *, round_even((all_sales_count * 1000)::BIGINT / 10, 0) / 100 AS sales FROM stock_rows)
WINDOW series AS (PARTITION BY shop, goods_code ORDER BY oper_day)
