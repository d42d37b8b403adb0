-- uses: stock_rows
WITH flags AS (
    SELECT strftime(oper_day, '%Y-%m') AS ym, (shop, goods_code) AS series, COLUMNS(*) IS NULL FROM stock_rows
)
SELECT
    ym, column_name, count(*) FILTER (missing) AS null_count, count(*) AS row_count,
    count(DISTINCT series) FILTER (missing) AS series_count
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (ym, series)) INTO NAME column_name VALUE missing)
GROUP BY ym, column_name
HAVING null_count > 0
