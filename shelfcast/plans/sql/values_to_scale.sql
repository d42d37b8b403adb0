-- uses: columns_to_scale
UNPIVOT columns_to_scale
ON COLUMNS(* EXCLUDE (oper_day, shop, goods_code_1c, goods_code)) INTO NAME column_name VALUE value
