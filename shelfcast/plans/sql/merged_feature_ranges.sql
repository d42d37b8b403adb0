-- uses: values_to_scale
SELECT
    shop, goods_code_1c, column_name, min(value) AS min_value, max(value) AS max_value,
    CASE WHEN max(oper_day) < '2024-10-01' THEN 'saved' WHEN min(oper_day) < '2024-10-01' THEN 'both' ELSE 'batch' END
        AS origin
FROM values_to_scale
GROUP BY ALL
