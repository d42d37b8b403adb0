-- uses: prepared_panel
-- One row per row of February to April and categorical input.
UNPIVOT (
    SELECT
        oper_day, shop AS shop_no, goods_code, shop::VARCHAR AS shop, goods_code_1c, subgroup, goods_group, category,
        if(action_type = '0', '', action_type) AS action_type
    FROM prepared_panel
    WHERE oper_day BETWEEN '2024-02-01' AND '2024-04-30'
)
ON shop, goods_code_1c, subgroup, goods_group, category, action_type INTO NAME column_name VALUE value
