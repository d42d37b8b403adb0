-- uses: values_to_scale
SELECT shop, goods_code_1c, column_name, min(value) AS min_value, max(value) AS max_value
FROM values_to_scale
GROUP BY ALL
