-- uses: modelled_categories, category_codes, normalized_features, prepared_panel
WITH coded AS (
    SELECT oper_day, shop_no AS shop, goods_code, list(code ORDER BY list_position(
        ['shop', 'goods_code_1c', 'subgroup', 'goods_group', 'category', 'action_type'], column_name
    )) AS codes
    FROM modelled_categories JOIN category_codes USING (column_name, value)
    GROUP BY ALL
), assembled AS (
    SELECT
        oper_day, shop, goods_code, codes, [
            n.price, n.temperature, n.prcp, holiday, pre_holiday, is_working_day, weekend,
            n.category_avg_price, n.price_level, is_new, n.all_sales_count_ma_30, n.all_sales_count_ma_7,
            n.till_count_ma_7, n.till_count_ma_30, n.price_ma_7, n.price_ma_30, n.currency_rate_ma_7,
            n.all_sales_count_lag_1, n.all_sales_count_lag_7, returns_rate_lag_1, sell_ratio_lag_1, sold_out_lag_1,
            n.average_trend_lag_1, trend_growth_rate_lag_1, all_sales_count_growth_rate_1,
            all_sales_count_growth_rate_7, n.price_growth_rate_7, n.day_inflation, n.till_count_lag_1,
            n.till_count_lag_7, n.price_lag_1, n.price_lag_7, n.currency_rate_lag_1,
            n.till_count_growth_rate_1, n.till_count_growth_rate_7
        ] || date_features AS features,
        is_sell, [n.all_sales_count, n.till_count, n.action_count] AS counts
    FROM coded
    JOIN normalized_features n USING (oper_day, shop, goods_code)
    JOIN prepared_panel USING (oper_day, shop, goods_code)
)
SELECT 'is_sell' AS model_name, * EXCLUDE (is_sell, counts), [is_sell::DOUBLE] AS targets FROM assembled
UNION ALL
SELECT 'count', * EXCLUDE (is_sell) FROM assembled WHERE is_sell = 1
