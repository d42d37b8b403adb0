WITH exported AS (SELECT DISTINCT shop, oper_day FROM leftovers), calendar AS (
    SELECT shop, unnest(
        generate_series(date_trunc('month', min(oper_day)), last_day(max(oper_day)), INTERVAL 1 DAY)
    )::DATE AS due_day
    FROM exported
    GROUP BY shop
)
SELECT
    calendar.shop, strftime(due_day, '%Y-%m') AS ym, min(due_day) AS month_start, max(due_day) AS month_end,
    count(oper_day) AS exported_days, count(*) - count(oper_day) AS missing_days
FROM calendar LEFT JOIN exported ON exported.shop = calendar.shop AND oper_day = due_day
GROUP BY ALL
