-- uses: promoted_lines
SELECT
    strftime(oper_day, '%Y-%m') AS ym, shop, action_type,
    count(DISTINCT uid_purchase) AS receipt_count, count(DISTINCT goods_code_1c) AS product_count,
    sum(units)::DOUBLE AS units, coalesce(sum(amount), 0)::DOUBLE AS amount,
    coalesce(sum(discount_value), 0)::DOUBLE AS discount_value,
    coalesce(sum(amount), 0)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY ym, shop), 0) AS amount_share
FROM promoted_lines
GROUP BY ym, shop, action_type
QUALIFY action_type IS NOT NULL
