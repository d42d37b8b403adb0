-- uses: stock_rows
WITH RECURSIVE sales AS (
    SELECT
        shop, goods_code, oper_day, greatest(all_sales_count, 0)::DOUBLE AS sold,
        row_number() OVER (PARTITION BY shop, goods_code ORDER BY oper_day) AS row_no
    FROM stock_rows
    WHERE all_sales_count IS NOT NULL
), weights AS (
    SELECT unnest([0.05, 0.1, 0.2, 0.3, 0.5])::DOUBLE AS weight
), candidates AS (
    SELECT 'level' AS method, weight AS alpha, NULL::DOUBLE AS beta FROM weights
    UNION ALL
    SELECT 'two_part', a.weight, b.weight FROM weights a, weights b
), states AS (
    SELECT
        shop, goods_code, oper_day, row_no, method, alpha, beta, NULL::DOUBLE AS error,
        sold AS level, (sold > 0)::DOUBLE AS chance, nullif(sold, 0) AS size
    FROM sales, candidates
    WHERE row_no = 1
    UNION ALL
    SELECT
        s.shop, s.goods_code, s.oper_day, s.row_no, method, alpha, beta,
        pow(sold - if(method = 'level', level, chance * coalesce(size, 0)), 2),
        alpha * sold + (1 - alpha) * level,
        alpha * (sold > 0)::DOUBLE + (1 - alpha) * chance,
        if(sold > 0, coalesce(beta * sold + (1 - beta) * size, sold), size)
    FROM states p
    JOIN sales s ON s.shop = p.shop AND s.goods_code = p.goods_code AND s.row_no = p.row_no + 1
), judged AS (
    SELECT
        shop, goods_code, max(oper_day) AS last_day, method, alpha, beta,
        avg(error) FILTER (oper_day < '2024-12-01') AS fit_mse,
        avg(error) FILTER (oper_day >= '2024-12-01') AS test_mse,
        arg_max(if(method = 'level', level, chance * coalesce(size, 0)), row_no) AS next_units
    FROM states
    GROUP BY ALL
), tied AS (
    SELECT * FROM judged
    WINDOW series AS (PARTITION BY shop, goods_code)
    QUALIFY coalesce(fit_mse - min(fit_mse) OVER series <= 1e-9 * (1 + min(fit_mse) OVER series), true)
)
SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY shop, goods_code ORDER BY method, alpha, beta) = 1
