-- uses: columns_to_scale
WITH marked AS (
    SELECT
        oper_day, shop, goods_code_1c, goods_code, oper_day < '2024-04-01' AS saved,
        COLUMNS(* EXCLUDE (oper_day, shop, goods_code_1c, goods_code, currency_rate)) AS 'raw_\0'
    FROM columns_to_scale
)
SELECT
    oper_day, shop, goods_code_1c, goods_code,
    (COLUMNS('^raw_(.*)') - min(COLUMNS('^raw_(.*)')) FILTER (saved) OVER pair) / (
        max(COLUMNS('^raw_(.*)')) FILTER (saved) OVER pair - min(COLUMNS('^raw_(.*)')) FILTER (saved) OVER pair + 1e-8
    ) AS '\1',
    bool_or(saved) OVER pair AS known_series
FROM marked
WINDOW pair AS (PARTITION BY shop, goods_code_1c)
QUALIFY NOT saved
