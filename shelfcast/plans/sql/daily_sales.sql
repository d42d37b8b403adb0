-- uses: promoted_lines
SELECT
    oper_day, shop, goods_code_1c,
    round_even((paid * 100000)::DOUBLE / nullif(sold * 1000, 0)::DOUBLE, 0) / 100 AS avg_price,
    round_even((sold * 1000)::DOUBLE / 10, 0) / 100 AS till_count,
    action_type, paid::DOUBLE AS amount, discount::DOUBLE AS discount_value, promo_paid::DOUBLE AS action_amount,
    round_even((promo_sold * 1000)::DOUBLE / 10, 0) / 100 AS action_count,
    round_even((promo_paid * 100000)::DOUBLE / nullif(promo_sold * 1000, 0)::DOUBLE, 0) / 100 AS action_avg_price
FROM (
    SELECT
        oper_day, shop, goods_code_1c, max(action_type) AS action_type,
        sum(units) AS sold, coalesce(sum(amount), 0) AS paid, coalesce(sum(discount_value), 0) AS discount,
        coalesce(sum(units) FILTER (action_type IS NOT NULL), 0) AS promo_sold,
        coalesce(sum(amount) FILTER (action_type IS NOT NULL), 0) AS promo_paid
    FROM promoted_lines
    GROUP BY oper_day, shop, goods_code_1c
)
