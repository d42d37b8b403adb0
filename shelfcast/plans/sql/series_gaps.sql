-- uses: stock_rows
SELECT
    shop, goods_code, oper_day + 1 AS gap_start,
    lead(oper_day) OVER (PARTITION BY shop, goods_code ORDER BY oper_day) - 1 AS gap_end,
    (gap_end - gap_start + 1)::INT AS missing_days
FROM stock_rows
QUALIFY missing_days > 0
