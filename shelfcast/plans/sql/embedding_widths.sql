WITH sizes AS (
    SELECT
        count(DISTINCT COLUMNS('^(shop|goods_code_1c|subgroup|goods_group|category)$')),
        (SELECT 1 + count(DISTINCT action_type) FROM loy_discount_position WHERE action_type NOT IN ('', '0'))
            AS action_type
    FROM leftovers
)
SELECT *, least(49, greatest(1, floor(value_count ** 0.37)))::INT + 1 AS width
FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME column_name VALUE value_count)
