-- uses: promoted_lines
SELECT
    uid_purchase, position_order, oper_day, shop, goods_code, goods_code_1c, pack_size,
    units::DOUBLE AS units, amount::DOUBLE AS amount, discount_value::DOUBLE AS discount_value, action_type
FROM promoted_lines
