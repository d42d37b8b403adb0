-- uses: stock_rows
SELECT
    oper_day, shop, goods_code,
    sum(cents) OVER product / (100 * count(*) OVER product) AS category_avg_price,
    cents * count(*) OVER product / nullif(sum(cents) OVER product, 0) AS price_level,
    avg(cents) OVER shelf / 100 AS subgroup_avg_price,
    cents / nullif(avg(cents) OVER shelf, 0) AS subgroup_price_level
FROM (SELECT *, coalesce(price * 100, 0)::BIGINT AS cents FROM stock_rows)
WINDOW
    product AS (PARTITION BY oper_day, shop, goods_code_1c, subgroup),
    shelf AS (PARTITION BY oper_day, shop, subgroup)
