-- uses: values_to_scale
SELECT
    shop, goods_code_1c, column_name,
    min(value) FILTER (oper_day < '2024-12-01') AS saved_min, max(value) FILTER (oper_day < '2024-12-01') AS saved_max,
    min(value) AS running_min, max(value) AS running_max,
    abs(saved_min - running_min) / (abs(saved_min) + 1e-8) > 0.1
        OR abs(saved_max - running_max) / (abs(saved_max) + 1e-8) > 0.1 AS drifted
FROM values_to_scale
GROUP BY shop, goods_code_1c, column_name
