-- Each sold line with its receipt, shop and product, in exact decimals.
SELECT
    line.uid_purchase, line.position_order, receipt.oper_day::DATE AS oper_day, shop,
    goods.goods_code, goods_code_1c,
    if(contains(line.goods_code, '-'), try_cast(split_part(line.goods_code, '-', 2) AS INT), 1) AS pack_size,
    line.quantity::DECIMAL(24, 3) * pack_size AS units, line.amount, line.discount_value,
    receipt.shop_number, cash_number, shift_number, purchase_number
FROM (SELECT DISTINCT * FROM positions) line
JOIN (SELECT DISTINCT * FROM purchases) receipt USING (uid_purchase)
JOIN shops USING (shop_number)
JOIN goods ON goods.goods_code = split_part(line.goods_code, '-', 1)
WHERE receipt.oper_day >= '2024-01-01' AND receipt.amount <> 0
    AND line.date_commit >= '2024-01-01' AND line.quantity > 0
    AND regexp_full_match(line.goods_code, '[^-]*(-[0-9]{1,4})?')
