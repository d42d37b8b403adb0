SELECT
    goods_code, pair.goods_code_1c, count(*) OVER (PARTITION BY pair.goods_code_1c) AS codes_of_product,
    count(*) OVER (PARTITION BY goods_code) AS products_of_code, goods.goods_code_1c AS catalogue_code,
    first_day, last_day
FROM (
    SELECT goods_code, goods_code_1c, min(oper_day) AS first_day, max(oper_day) AS last_day FROM leftovers GROUP BY ALL
) pair
LEFT JOIN goods USING (goods_code)
QUALIFY codes_of_product > 1 OR products_of_code > 1 OR catalogue_code IS DISTINCT FROM pair.goods_code_1c
