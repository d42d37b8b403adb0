SELECT *, if(all_sales_count > 0, 1, 0) AS is_sell FROM leftovers
