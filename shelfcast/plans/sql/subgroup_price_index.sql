-- uses: cheap_basket, rates_and_weather
WITH days AS (
    SELECT DISTINCT oper_day, subgroup, basket_price, currency_rate
    FROM cheap_basket JOIN rates_and_weather USING (oper_day, shop, goods_code)
), months AS (
    SELECT
        subgroup, strftime(oper_day, '%Y-%m') AS ym, count(*)::INT AS day_count,
        avg(basket_price) AS local_price, avg(basket_price / currency_rate) AS usd_price
    FROM days
    GROUP BY ALL
)
SELECT
    *, 100 * local_price / nullif(first(local_price) OVER history, 0) AS local_index,
    100 * usd_price / nullif(first(usd_price) OVER history, 0) AS usd_index
FROM months
WINDOW history AS (PARTITION BY subgroup ORDER BY ym)
