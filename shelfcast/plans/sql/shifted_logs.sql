-- uses: stock_rows
WITH shifted AS (
    SELECT
        *, if(min(price) OVER () < 0, abs(min(price) OVER ()) + 1, 0)::DOUBLE AS price_shift,
        if(min(stock) OVER () < 0, abs(min(stock) OVER ()) + 1, 0)::DOUBLE AS stock_shift,
        if(min(all_sales_count) OVER () < 0, abs(min(all_sales_count) OVER ()) + 1, 0)::DOUBLE AS all_sales_count_shift
    FROM stock_rows
)
SELECT
    oper_day, shop, goods_code, ln(1 + price + price_shift) AS price_log, price_shift,
    ln(1 + stock + stock_shift) AS stock_log, stock_shift,
    ln(1 + all_sales_count + all_sales_count_shift) AS all_sales_count_log, all_sales_count_shift
FROM shifted
