-- uses: stock_rows
SELECT
    oper_day, shop, goods_code, strftime(oper_day, '%Y-%m') AS ym,
    row_number() OVER (PARTITION BY ym ORDER BY shop, goods_code, oper_day) AS row_position
FROM stock_rows
