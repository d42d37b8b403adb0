-- uses: columns_to_scale, prepared_panel, cyclic_dates
WITH marked AS (
    SELECT
        oper_day, shop, goods_code_1c, goods_code,
        COLUMNS(* EXCLUDE (oper_day, shop, goods_code_1c, goods_code, currency_rate)) AS 'raw_\0'
    FROM columns_to_scale
), scaled AS (
    SELECT
        oper_day, shop, goods_code,
        (COLUMNS('^raw_(.*)') - min(COLUMNS('^raw_(.*)')) OVER pair)
            / (max(COLUMNS('^raw_(.*)')) OVER pair - min(COLUMNS('^raw_(.*)')) OVER pair + 1e-8) AS '\1'
    FROM marked
    WINDOW pair AS (PARTITION BY shop, goods_code_1c)
)
SELECT
    scaled.*, if(action_type = '0', '', action_type) AS action_type,
    [day, month_sin, month_cos, day_of_week_sin, day_of_week_cos, day_of_month_sin, day_of_month_cos] AS date_features
FROM scaled JOIN prepared_panel USING (oper_day, shop, goods_code) JOIN cyclic_dates USING (oper_day, shop, goods_code)
