-- uses: resolved_lines
SELECT line.*, (
    SELECT max(action_type)
    FROM loy_transactions deal
    JOIN loy_discount_position discount ON transaction_id = iddisc AND discount.shop_number = deal.shop_number
    WHERE transaction_time >= '2024-01-01' AND deal.shop_number = line.shop_number
        AND deal.cash_number = line.cash_number AND deal.shift_number = line.shift_number
        AND deal.purchase_number = line.purchase_number AND discount.position_order = line.position_order
) AS action_type
FROM resolved_lines line
