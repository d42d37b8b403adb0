-- uses: stock_rows, clean_sheets
SELECT
    oper_day, shop, goods_code, price::DOUBLE AS price, usd AS currency_rate,
    concat_ws(',', if(price <> 0, NULL, 'price'), if(usd <> 0, NULL, 'currency_rate')) AS bad_columns
FROM stock_rows LEFT JOIN clean_sheets ON sheet = 'currency' AND sheet_day = oper_day
WHERE bad_columns <> ''
