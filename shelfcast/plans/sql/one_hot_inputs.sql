-- uses: modelled_categories, model_inputs
WITH placed AS (
    SELECT *, list_position(
        ['shop', 'goods_code_1c', 'subgroup', 'goods_group', 'category', 'action_type'], column_name
    ) AS place
    FROM modelled_categories
), known AS (
    SELECT DISTINCT place, value FROM placed WHERE oper_day < '2024-04-01'
), slots AS (
    -- A column's last slot is for the values that it does not know.
    SELECT *, row_number() OVER (
        ORDER BY place, value IS NULL, if(place = 1, try_cast(value AS BIGINT), 0), value
    ) - 1 AS slot
    FROM (SELECT * FROM known UNION ALL SELECT unnest(range(1, 7)), NULL)
), hot AS (
    SELECT
        oper_day, shop_no AS shop, goods_code, list(coalesce(own.slot, other.slot) ORDER BY p.place) AS hot_slots,
        (SELECT count(*) FROM slots) AS first_number
    FROM placed p
    LEFT JOIN slots own ON own.place = p.place AND own.value = p.value
    JOIN slots other ON other.place = p.place AND other.value IS NULL
    GROUP BY oper_day, shop_no, goods_code
)
SELECT
    oper_day, shop, goods_code, targets[1]::INT AS is_sell, (first_number + 42)::INT AS slot_count,
    (hot_slots || range(first_number, first_number + 42))::INT[] AS slots,
    [1, 1, 1, 1, 1, 1]::DOUBLE[] || [asinh(x) FOR x IN features] AS slot_values
FROM hot JOIN model_inputs USING (oper_day, shop, goods_code)
WHERE model_name = 'is_sell'
