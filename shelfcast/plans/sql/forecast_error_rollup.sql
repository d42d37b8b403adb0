-- uses: stock_rows
WITH scored AS (
    SELECT *, avg(all_sales_count) OVER (
        PARTITION BY shop, goods_code ORDER BY oper_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS forecast
    FROM stock_rows
    QUALIFY forecast IS NOT NULL AND all_sales_count IS NOT NULL AND (stock > 0 OR all_sales_count > 0)
)
SELECT
    (3 - grouping(category) - grouping(goods_group) - grouping(subgroup))::INT AS depth,
    category, goods_group, subgroup,
    count(*) AS row_count, sum(all_sales_count)::DOUBLE AS actual_units, sum(forecast) AS forecast_units,
    avg(abs(all_sales_count - forecast)) AS mae, avg((all_sales_count - forecast) ** 2) AS mse
FROM scored
GROUP BY ROLLUP (category, goods_group, subgroup)
HAVING row_count > 0
