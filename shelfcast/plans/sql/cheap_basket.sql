-- uses: stock_rows, repaired_prices
WITH kept AS (
    SELECT
        oper_day, shop, goods_code, subgroup, repaired_prices.price,
        row_number() OVER (market ORDER BY repaired_prices.price, shop, goods_code) AS price_rank,
        count(*) OVER market AS group_size
    FROM repaired_prices JOIN stock_rows USING (oper_day, shop, goods_code)
    WHERE subgroup IS NOT NULL
    WINDOW market AS (PARTITION BY oper_day, subgroup)
    QUALIFY price_rank * 4 <= group_size
)
SELECT *, sum((price * 100)::BIGINT) OVER basket / (100 * count(*) OVER basket) AS basket_price
FROM kept
WINDOW basket AS (PARTITION BY oper_day, subgroup)
