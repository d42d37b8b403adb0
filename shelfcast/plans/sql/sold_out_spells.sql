-- uses: stock_rows, stock_row_measures
WITH marked AS (
    SELECT
        oper_day, shop, goods_code, all_sales_count, sold_out,
        avg(all_sales_count) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS usual,
        if(lag(sold_out) OVER series = 1 AND lag(oper_day) OVER series = oper_day - 1, 0, 1) AS starts
    FROM stock_rows JOIN stock_row_measures USING (oper_day, shop, goods_code)
    WINDOW series AS (PARTITION BY shop, goods_code ORDER BY oper_day)
)
SELECT
    shop, goods_code, min(oper_day) AS first_day, max(oper_day) AS last_day, count(*)::INT AS day_count,
    coalesce(sum(all_sales_count), 0)::DOUBLE AS sold_units, max(usual) FILTER (starts = 1) AS usual_units
FROM (
    SELECT *, sum(starts) OVER (PARTITION BY shop, goods_code ORDER BY oper_day) AS spell
    FROM marked WHERE sold_out = 1
)
GROUP BY shop, goods_code, spell
