-- uses: keyword_strings, response_days
SELECT
    keywords, trend_date, average_trend, trend_growth_rate,
    score_0::DOUBLE AS score_0, score_1::DOUBLE AS score_1, score_2::DOUBLE AS score_2,
    score_3::DOUBLE AS score_3, score_4::DOUBLE AS score_4
FROM response_days
UNION ALL
SELECT
    keywords, trend_date, 0, 0,
    0, if(len(words) > 1, 0, NULL), if(len(words) > 2, 0, NULL), if(len(words) > 3, 0, NULL),
    if(len(words) > 4, 0, NULL)
FROM (SELECT *, DATE '2024-01-01' + unnest(range(366))::INT AS trend_date FROM keyword_strings)
ANTI JOIN response_days USING (keywords, trend_date)
