-- uses: stock_rows
WITH known AS (
    SELECT *, all_sales_count::DOUBLE AS units, (all_sales_count > 0)::INT AS sold
    FROM stock_rows
    WHERE all_sales_count IS NOT NULL
), guesses AS (
    SELECT oper_day, units, sold, unnest([
        {method: 'lag_1', forecast: lag(units) OVER w, chance: lag(sold::DOUBLE) OVER w},
        {method: 'lag_7', forecast: lag(units, 7) OVER w, chance: lag(sold::DOUBLE, 7) OVER w},
        {method: 'ma_7', forecast: avg(units) OVER week_before, chance: avg(sold) OVER week_before},
        {method: 'ma_30', forecast: avg(units) OVER month_before, chance: avg(sold) OVER month_before}
    ], recursive := true)
    FROM known
    WINDOW
        w AS (PARTITION BY shop, goods_code ORDER BY oper_day),
        week_before AS (PARTITION BY shop, goods_code ORDER BY oper_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
        month_before AS (PARTITION BY shop, goods_code ORDER BY oper_day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT
    method, strftime(oper_day, '%Y-%m') AS ym, count(*) AS row_count,
    avg((units - forecast) ** 2) AS mse, avg(abs(units - forecast)) AS mae,
    avg(((chance >= 0.5)::INT = sold)::INT) AS accuracy,
    avg(-ln(least(greatest(if(sold = 1, chance, 1 - chance), 1e-7), 1 - 1e-7))) AS cross_entropy
FROM guesses
WHERE forecast IS NOT NULL
GROUP BY ALL
