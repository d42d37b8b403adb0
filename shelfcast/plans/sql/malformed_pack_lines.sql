SELECT DISTINCT * FROM positions
WHERE date_commit >= '2024-01-01' AND NOT regexp_full_match(goods_code, '[^-]*(-[0-9]{1,4})?')
