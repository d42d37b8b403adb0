-- uses: stock_rows, clean_sheets
WITH quotes AS (SELECT sheet_day AS quoted_on, usd AS rate FROM clean_sheets WHERE sheet = 'currency' AND usd <> 0)
SELECT
    oper_day, shop, goods_code, coalesce(rate, (SELECT arg_min(rate, quoted_on) FROM quotes)) AS currency_rate,
    coalesce(tavg, 0) AS temperature, coalesce(prcp, 0) AS prcp
FROM stock_rows
ASOF LEFT JOIN quotes ON oper_day >= quoted_on
LEFT JOIN clean_sheets ON sheet = 'weather' AND sheet_day = oper_day
