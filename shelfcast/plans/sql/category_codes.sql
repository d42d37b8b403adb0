-- uses: modelled_categories
SELECT
    column_name, value,
    row_number() OVER (
        PARTITION BY column_name ORDER BY if(column_name = 'shop', try_cast(value AS BIGINT), 0), value
    )::INT - 1 AS code,
    count(*) AS row_count
FROM modelled_categories
GROUP BY column_name, value
