-- uses: stock_rows
WITH candidates AS (
    SELECT
        *, nullif(price, 0) AS own,
        last(own IGNORE NULLS) OVER (product ROWS UNBOUNDED PRECEDING) AS earlier,
        first(own IGNORE NULLS) OVER (product ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later
    FROM stock_rows
    WINDOW product AS (PARTITION BY shop, goods_code_1c ORDER BY goods_code, oper_day)
)
SELECT
    oper_day, shop, goods_code, goods_code_1c, coalesce(earlier, later)::DOUBLE AS price,
    CASE WHEN own IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'forward' ELSE 'backward' END AS price_source
FROM candidates
WHERE coalesce(earlier, later) IS NOT NULL
