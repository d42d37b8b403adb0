-- uses: keyword_strings
-- One row per response and day. The two columns ending in _3 are rounded to three places from whole numbers.
WITH days AS (
    SELECT
        keywords, window_start, trend_date, sum(score) AS total, nullif(count(score), 0) AS n,
        max(score) FILTER (keyword = words[1]) AS score_0, max(score) FILTER (keyword = words[2]) AS score_1,
        max(score) FILTER (keyword = words[3]) AS score_2, max(score) FILTER (keyword = words[4]) AS score_3,
        max(score) FILTER (keyword = words[5]) AS score_4
    FROM (SELECT DISTINCT * FROM trend_responses) JOIN keyword_strings USING (keywords)
    WHERE year(trend_date) = 2024
    GROUP BY ALL
)
SELECT
    *, total / n AS average_trend,
    coalesce((total / n - lag(total / n) OVER response) / 100, 0) AS trend_growth_rate,
    round_even(1000 * total / n, 0) / 1000 AS average_trend_3,
    round_even(
        10 * (total * lag(n) OVER response - n * lag(total) OVER response) / (n * lag(n) OVER response), 0
    ) / 1000 AS trend_growth_rate_3
FROM days
WINDOW response AS (PARTITION BY keywords, window_start ORDER BY trend_date)
QUALIFY window_start = min(window_start) OVER (PARTITION BY keywords, trend_date)
