-- uses: stock_rows
WITH lags AS (
    SELECT
        oper_day, shop, goods_code, p0, lag(p0, 1) OVER series AS p1, lag(p0, 7) OVER series AS p7,
        lag(s0, 1) OVER series AS s1, lag(s0, 2) OVER series AS s2,
        lag(s0, 7) OVER series AS s7, lag(s0, 14) OVER series AS s14
    FROM (SELECT *, (all_sales_count * 1000)::BIGINT AS s0, nullif(price * 1000, 0)::BIGINT AS p0 FROM stock_rows)
    WINDOW series AS (PARTITION BY shop, goods_code ORDER BY oper_day)
)
SELECT
    oper_day, shop, goods_code, s1 / 1000 AS all_sales_count_lag_1, s7 / 1000 AS all_sales_count_lag_7,
    p1 / 1000 AS price_lag_1, p7 / 1000 AS price_lag_7,
    coalesce(round_even(100000 * (s1 - s2) / nullif(s1, 0), 0), 0) / 1000 AS all_sales_count_growth_rate_1,
    coalesce(round_even(100000 * (s7 - s14) / nullif(s7, 0), 0), 0) / 1000 AS all_sales_count_growth_rate_7,
    coalesce(round_even(100000 * (p0 - p7) / p0, 0), 0) / 1000 AS price_growth_rate_7
FROM lags
