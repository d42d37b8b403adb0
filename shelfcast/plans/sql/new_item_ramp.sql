-- uses: stock_rows
SELECT
    category, ((oper_day - launch) // 7)::INT AS week_no, count(DISTINCT (shop, goods_code_1c)) AS pair_count,
    count(*) AS row_count, avg(all_sales_count) AS mean_units, avg(if(all_sales_count > 0, 1, 0)) AS sell_share
FROM stock_rows
JOIN (SELECT shop, goods_code_1c, min(oper_day) AS launch FROM new_items WHERE is_new = 1 GROUP BY ALL)
    USING (shop, goods_code_1c)
WHERE oper_day >= launch
GROUP BY ALL
