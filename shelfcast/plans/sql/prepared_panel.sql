-- uses: enriched_panel, stock_rows, response_days, basket_inflation
-- All 65 columns. Values to be rounded are carried as whole thousandths.
WITH thousandths AS (
    SELECT
        oper_day, shop, goods_code, sold_out,
        (till_count * 1000)::BIGINT AS till, (given.all_sales_count * 1000)::BIGINT AS sales,
        (panel.price * 1000)::BIGINT AS shelf, (currency_rate * 1000)::BIGINT AS rate,
        round_even((given.all_returns_count * 1000)::BIGINT * 1000 / nullif(sales, 0), 0) AS returned,
        coalesce(round_even(sales * 1000 / nullif(given.stock * 1000, 0)::BIGINT, 0), 1000) AS sell_through,
        average_trend_3, trend_growth_rate_3
    FROM enriched_panel panel
    JOIN stock_rows given USING (oper_day, shop, goods_code)
    LEFT JOIN (FROM (SELECT DISTINCT * FROM keyword_groups) JOIN response_days USING (keywords)) interest
        ON interest.subgroup = panel.subgroup AND trend_date = oper_day
), history AS (
    SELECT
        oper_day, shop, goods_code,
        round_even(avg(till) OVER week_before, 0) / 1000 AS till_count_ma_7,
        round_even(avg(till) OVER month_before, 0) / 1000 AS till_count_ma_30,
        round_even(avg(sales) OVER week_before, 0) / 1000 AS all_sales_count_ma_7,
        round_even(avg(sales) OVER month_before, 0) / 1000 AS all_sales_count_ma_30,
        round_even(avg(shelf) OVER (w ROWS 6 PRECEDING), 0) / 1000 AS price_ma_7,
        round_even(avg(shelf) OVER (w ROWS 29 PRECEDING), 0) / 1000 AS price_ma_30,
        round_even(avg(rate) OVER (w ROWS 6 PRECEDING), 0) / 1000 AS currency_rate_ma_7,
        lag(till, 1) OVER w / 1000 AS till_count_lag_1, lag(till, 7) OVER w / 1000 AS till_count_lag_7,
        lag(sales, 1) OVER w / 1000 AS all_sales_count_lag_1, lag(sales, 7) OVER w / 1000 AS all_sales_count_lag_7,
        lag(shelf, 1) OVER w / 1000 AS price_lag_1, lag(shelf, 7) OVER w / 1000 AS price_lag_7,
        lag(rate) OVER w / 1000 AS currency_rate_lag_1, lag(returned) OVER w / 1000 AS returns_rate_lag_1,
        lag(sell_through) OVER w / 1000 AS sell_ratio_lag_1, lag(sold_out::DOUBLE) OVER w AS sold_out_lag_1,
        lag(average_trend_3) OVER w AS average_trend_lag_1, lag(trend_growth_rate_3) OVER w AS trend_growth_rate_lag_1,
        round_even(100000 * (lag(sales, 1) OVER w - lag(sales, 2) OVER w) / nullif(lag(sales, 1) OVER w, 0), 0) / 1000
            AS all_sales_count_growth_rate_1,
        round_even(100000 * (lag(sales, 7) OVER w - lag(sales, 14) OVER w) / nullif(lag(sales, 7) OVER w, 0), 0) / 1000
            AS all_sales_count_growth_rate_7,
        round_even(100000 * (lag(till, 1) OVER w - lag(till, 2) OVER w) / nullif(lag(till, 1) OVER w, 0), 0) / 1000
            AS till_count_growth_rate_1,
        round_even(100000 * (lag(till, 7) OVER w - lag(till, 14) OVER w) / nullif(lag(till, 7) OVER w, 0), 0) / 1000
            AS till_count_growth_rate_7,
        round_even(100000 * (shelf - lag(shelf, 7) OVER w) / shelf, 0) / 1000 AS price_growth_rate_7
    FROM thousandths
    WINDOW
        w AS (PARTITION BY shop, goods_code ORDER BY oper_day),
        week_before AS (PARTITION BY shop, goods_code ORDER BY oper_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
        month_before AS (PARTITION BY shop, goods_code ORDER BY oper_day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
), filled AS (
    SELECT
        enriched_panel.* REPLACE (
            coalesce(price_level, 0) AS price_level, coalesce(action_type, '') AS action_type,
            coalesce(amount, 0) AS amount, coalesce(discount_value, 0) AS discount_value,
            coalesce(action_amount, 0) AS action_amount, coalesce(action_count, 0) AS action_count,
            coalesce(action_avg_price, 0) AS action_avg_price
        ),
        coalesce(COLUMNS('^(.*_(?:ma|lag|growth_rate)_[0-9]+)$'), 0) AS '\1',
        coalesce(day_inflation, 0) AS day_inflation
    FROM enriched_panel
    JOIN history USING (oper_day, shop, goods_code)
    LEFT JOIN basket_inflation USING (oper_day, shop, subgroup)
)
SELECT * FROM filled WHERE stock > 0 AND COLUMNS(*) IS NOT NULL
