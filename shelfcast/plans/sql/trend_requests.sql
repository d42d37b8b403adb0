-- uses: keyword_strings
WITH starts AS (
    SELECT *, (SELECT max(trend_date) FROM trend_responses landed WHERE landed.keywords = listed.keywords) AS last_day
    FROM keyword_strings listed
)
SELECT
    keywords, moment::DATE AS window_start, least(moment::DATE + 183, DATE '2024-12-31') AS window_end,
    words, last_day IS NOT NULL AS resumed
FROM starts,
    unnest(generate_series(coalesce(last_day, DATE '2024-01-01'), DATE '2024-12-31', INTERVAL 184 DAY)) cuts(moment)
