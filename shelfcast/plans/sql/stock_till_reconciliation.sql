-- uses: stock_rows, resolved_lines
WITH by_stock AS (
    SELECT oper_day, shop, goods_code_1c, sum(coalesce(all_sales_count, 0)) AS exported FROM stock_rows GROUP BY ALL
), by_till AS (SELECT oper_day, shop, goods_code_1c, sum(units) AS rung_up FROM resolved_lines GROUP BY ALL)
SELECT
    strftime(oper_day, '%Y-%m') AS ym, shop, goods_code_1c,
    coalesce(sum(exported), 0)::DECIMAL(28, 3) AS stock_units, coalesce(sum(rung_up), 0)::DECIMAL(28, 3) AS till_units,
    (stock_units - till_units)::DECIMAL(28, 3) AS difference,
    count(*) FILTER (coalesce(exported, 0) <> coalesce(rung_up, 0)) AS days_differing,
    CASE WHEN count(rung_up) = 0 THEN 'stock' WHEN count(exported) = 0 THEN 'till' ELSE 'both' END AS found_in
FROM by_stock FULL JOIN by_till USING (oper_day, shop, goods_code_1c)
GROUP BY 1, 2, 3
