-- uses: stock_rows
SELECT
    oper_day, shop, goods_code, if(all_sales_count > 0, 1, 0) AS is_sell,
    coalesce((all_sales_count * 1000)::DOUBLE / nullif(stock * 1000, 0)::DOUBLE, 1) AS sell_ratio,
    coalesce(all_sales_count * sign(nullif(stock, 0)) > 0.85 * abs(stock), true)::INT AS sold_out,
    coalesce((all_returns_count * 1000)::DOUBLE / nullif(all_sales_count * 1000, 0)::DOUBLE, 0) AS returns_rate,
    greatest(stock, all_sales_count)::DOUBLE AS stock
FROM stock_rows
