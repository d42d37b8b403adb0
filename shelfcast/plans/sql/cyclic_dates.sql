-- uses: stock_rows
WITH angles AS (
    SELECT
        oper_day, shop, goods_code, 2 * pi() * (month(oper_day) - 1) / 11 AS in_year,
        2 * pi() * (isodow(oper_day) - 1) / 6 AS in_week,
        2 * pi() * day(oper_day) / day(last_day(make_date(2023, month(oper_day), 1))) AS in_month
    FROM stock_rows
)
SELECT
    oper_day, shop, goods_code, (oper_day - DATE '2010-01-01') / 32872 AS day,
    round(sin(in_year), 6) AS month_sin, round(cos(in_year), 6) AS month_cos,
    round(sin(in_week), 6) AS day_of_week_sin, round(cos(in_week), 6) AS day_of_week_cos,
    round(sin(in_month), 6) AS day_of_month_sin, round(cos(in_month), 6) AS day_of_month_cos
FROM angles
