-- uses: cheap_basket
SELECT
    *,
    coalesce(
        100 * (basket_price / nullif(lag(basket_price) OVER (PARTITION BY shop, subgroup ORDER BY oper_day), 0) - 1), 0
    ) AS price_change,
    price_change / basket_rows AS day_inflation
FROM (SELECT oper_day, shop, subgroup, count(*) AS basket_rows, basket_price FROM cheap_basket GROUP BY ALL)
