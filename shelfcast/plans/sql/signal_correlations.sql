-- uses: normalized_features, prepared_panel
WITH signals AS (
    SELECT
        category, scaled.all_sales_count AS demand, scaled.price, scaled.temperature, scaled.prcp,
        holiday, pre_holiday, weekend, is_new, scaled.average_trend_lag_1, scaled.currency_rate_lag_1,
        scaled.all_sales_count_lag_1, scaled.all_sales_count_ma_7
    FROM normalized_features scaled JOIN prepared_panel USING (oper_day, shop, goods_code)
)
SELECT
    category, feature_name, count(*) AS row_count,
    if(count(DISTINCT value) > 1 AND count(DISTINCT demand) > 1, corr(value, demand), NULL) AS correlation
FROM (UNPIVOT signals ON COLUMNS(* EXCLUDE (category, demand)) INTO NAME feature_name VALUE value)
GROUP BY category, feature_name
