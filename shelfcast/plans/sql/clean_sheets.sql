WITH dated AS (
    SELECT *, CASE
        WHEN sheet = 'weather' AND regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
            THEN try_strptime(date_text, '%Y-%m-%d')
        WHEN sheet IN ('currency', 'holidays') AND regexp_full_match(date_text, '\d\d?\.\d\d?\.\d{4}')
            THEN try_strptime(date_text, '%d.%m.%Y')
    END::DATE AS sheet_day
    FROM day_sheets
)
SELECT
    sheet, sheet_day, usd::DOUBLE AS usd, tavg::DOUBLE AS tavg, prcp::DOUBLE AS prcp,
    holiday, pre_holiday, rescheduled_working_day, count(*) OVER same_date AS times_given
FROM dated
WHERE year(sheet_day) > 0
WINDOW same_date AS (PARTITION BY sheet, sheet_day)
QUALIFY row_no = max(row_no) OVER same_date
