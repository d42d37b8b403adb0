-- uses: stock_rows, clean_sheets
SELECT
    oper_day, shop, goods_code, year(oper_day)::INT AS year, month(oper_day)::INT AS month,
    day(oper_day)::INT AS day_of_month, isodow(oper_day)::INT AS day_of_week,
    coalesce(holiday, 0) AS holiday, coalesce(pre_holiday, 0) AS pre_holiday,
    if(coalesce(holiday, 0) = 0 AND (day_of_week <= 5 OR rescheduled_working_day = 1), 1, 0) AS is_working_day,
    if(day_of_week > 5, 1, 0) AS weekend
FROM stock_rows LEFT JOIN clean_sheets ON sheet = 'holidays' AND sheet_day = oper_day
