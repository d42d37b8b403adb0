-- uses: daily_sales, subgroup_trends, enriched_panel, prepared_panel
WITH stored AS (
    SELECT 'daily_sales_export' AS stage, 1 AS run_no, oper_day FROM daily_sales
    UNION ALL SELECT 'subgroup_trends_publish', 1, oper_day FROM subgroup_trends WHERE oper_day IS NOT NULL
    UNION ALL SELECT 'enriched_panel_build', 1, oper_day FROM enriched_panel
    UNION ALL SELECT 'prepared_features_build', 2, oper_day FROM prepared_panel
    UNION ALL SELECT 'normalized_features_build', 2, oper_day FROM prepared_panel
    UNION ALL
    SELECT 'training_shards_write', 2, oper_day FROM prepared_panel WHERE year = 2024 AND month IN (2, 3)
    UNION ALL
    SELECT 'two_stage_forecast', 2, oper_day FROM prepared_panel WHERE year = 2024 AND month = 4
)
SELECT stage, strftime(oper_day, '%Y-%m') AS ym, count(*) AS row_count, run_no FROM stored GROUP BY ALL
