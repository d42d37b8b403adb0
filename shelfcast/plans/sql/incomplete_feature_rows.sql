-- uses: enriched_panel
SELECT oper_day, shop, goods_code, concat_ws(
    ',', if(subgroup IS NULL, 'subgroup', NULL), if(goods_group IS NULL, 'goods_group', NULL),
    if(category IS NULL, 'category', NULL), if(all_sales_count IS NULL, 'all_sales_count', NULL),
    if(all_returns_count IS NULL, 'all_returns_count', NULL), if(all_sales_amount IS NULL, 'all_sales_amount', NULL),
    if(currency_rate IS NULL, 'currency_rate', NULL)
) AS null_columns
FROM enriched_panel
WHERE stock > 0 AND null_columns <> ''
