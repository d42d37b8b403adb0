-- uses: stock_rows
WITH origins(origin_day) AS (VALUES (DATE '2024-12-24'), (DATE '2024-12-31')),
repaired AS (
    SELECT
        origin_day, oper_day AS last_day, shop, goods_code, goods_code_1c,
        coalesce(
            last(nullif(price, 0) IGNORE NULLS) OVER (product ROWS UNBOUNDED PRECEDING),
            first(nullif(price, 0) IGNORE NULLS) OVER (product ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        )::DOUBLE AS price
    FROM origins JOIN stock_rows ON oper_day <= origin_day
    WINDOW product AS (PARTITION BY origin_day, shop, goods_code_1c ORDER BY goods_code, oper_day)
),
latest AS (
    SELECT * FROM repaired WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY origin_day, shop, goods_code ORDER BY last_day DESC) = 1
),
ahead AS (SELECT *, unnest(range(1, 8))::INTEGER AS horizon FROM latest),
outlook AS (
    SELECT * FROM origins JOIN day_outlook ON issued_day <= origin_day
    QUALIFY row_number() OVER (PARTITION BY origin_day, oper_day ORDER BY issued_day DESC) = 1
)
SELECT
    origin_day, oper_day, shop, goods_code, horizon, last_day, origin_day - last_day < 14 AS is_active,
    goods_code_1c, price, coalesce(nullif(action_type, '0'), '') AS action_type,
    coalesce(tavg, 0)::DOUBLE AS temperature, coalesce(prcp, 0)::DOUBLE AS prcp,
    coalesce(holiday, 0) AS holiday, coalesce(pre_holiday, 0) AS pre_holiday,
    (isodow(oper_day) > 5)::INTEGER AS weekend,
    (
        coalesce(holiday, 0) = 0 AND (isodow(oper_day) <= 5 OR coalesce(rescheduled_working_day, 0) = 1)
    )::INTEGER AS is_working_day
FROM (SELECT *, origin_day + horizon AS oper_day FROM ahead)
LEFT JOIN (SELECT DISTINCT * FROM promo_plan) USING (oper_day, shop, goods_code_1c)
LEFT JOIN outlook USING (origin_day, oper_day)
