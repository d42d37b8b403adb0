-- uses: resolved_lines, daily_sales
-- Days before June keep what was known on 1 July; later days are those of a full export.
WITH known_in_july AS (
    SELECT line.*, (
        SELECT max(action_type)
        FROM loy_transactions deal
        JOIN loy_discount_position discount ON transaction_id = iddisc AND discount.shop_number = deal.shop_number
        WHERE transaction_time >= '2024-01-01' AND transaction_time < '2024-07-01'
            AND deal.shop_number = line.shop_number
            AND deal.cash_number = line.cash_number AND deal.shift_number = line.shift_number
            AND deal.purchase_number = line.purchase_number AND discount.position_order = line.position_order
    ) AS action_type
    FROM resolved_lines line
    SEMI JOIN (FROM positions WHERE date_commit < '2024-07-01') USING (uid_purchase, position_order)
    WHERE oper_day < '2024-06-01'
), totals AS (
    SELECT
        oper_day, shop, goods_code_1c, max(action_type) AS action_type,
        sum(units) AS sold, coalesce(sum(amount), 0) AS paid, coalesce(sum(discount_value), 0) AS discount,
        coalesce(sum(units) FILTER (action_type IS NOT NULL), 0) AS promo_sold,
        coalesce(sum(amount) FILTER (action_type IS NOT NULL), 0) AS promo_paid
    FROM known_in_july
    GROUP BY oper_day, shop, goods_code_1c
)
SELECT *, 2 AS run_no FROM daily_sales WHERE oper_day >= '2024-06-01'
UNION ALL
SELECT
    oper_day, shop, goods_code_1c,
    round_even((paid * 100000)::DOUBLE / nullif(sold * 1000, 0)::DOUBLE, 0) / 100,
    round_even((sold * 1000)::DOUBLE / 10, 0) / 100,
    action_type, paid::DOUBLE, discount::DOUBLE, promo_paid::DOUBLE,
    round_even((promo_sold * 1000)::DOUBLE / 10, 0) / 100,
    round_even((promo_paid * 100000)::DOUBLE / nullif(promo_sold * 1000, 0)::DOUBLE, 0) / 100,
    1
FROM totals
