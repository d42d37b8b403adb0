-- uses: daily_sales
SELECT
    shop, goods_code_1c,
    count(*) FILTER (promo) AS promo_days, count(*) FILTER (NOT promo) AS plain_days,
    avg(till_count) FILTER (promo) AS promo_units, avg(till_count) FILTER (NOT promo) AS plain_units,
    sum(amount) FILTER (promo) / nullif(sum(till_count) FILTER (promo), 0) AS promo_price,
    sum(amount) FILTER (NOT promo) / nullif(sum(till_count) FILTER (NOT promo), 0) AS plain_price,
    promo_units / nullif(plain_units, 0) AS uplift
FROM (SELECT *, action_count > 0 AS promo FROM daily_sales)
GROUP BY shop, goods_code_1c
HAVING promo_days > 0 AND plain_days > 0
