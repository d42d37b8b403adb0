-- uses: stock_rows
WITH dated AS (SELECT *, isodow(oper_day) AS weekday, all_sales_count::DOUBLE AS units FROM stock_rows),
training AS (FROM dated WHERE oper_day BETWEEN '2024-02-01' AND '2024-03-31' AND units IS NOT NULL),
ranges AS (SELECT shop, goods_code_1c, min(units) AS low, max(units) - low + 1e-8 AS width FROM training GROUP BY 1, 2),
means AS (
    SELECT shop, weekday, avg((units - low) / width) AS scaled_prediction
    FROM training JOIN ranges USING (shop, goods_code_1c)
    GROUP BY ALL
)
SELECT oper_day, shop, goods_code, scaled_prediction, scaled_prediction * width + low AS predicted_units
FROM dated LEFT JOIN means USING (shop, weekday) LEFT JOIN ranges USING (shop, goods_code_1c)
WHERE oper_day BETWEEN '2024-04-01' AND '2024-04-30'
