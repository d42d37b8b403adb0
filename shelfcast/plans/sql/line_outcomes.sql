SELECT
    strftime(date_commit, '%Y-%m') AS ym,
    CASE
        WHEN receipt.oper_day IS NULL THEN 'no_receipt'
        WHEN least(date_commit, receipt.oper_day) < '2024-01-01' THEN 'before_start'
        WHEN receipt.amount IS NULL OR receipt.amount = 0 THEN 'void_receipt'
        WHEN shop_number NOT IN (SELECT shop_number FROM shops) THEN 'unknown_shop'
        WHEN quantity IS NULL OR quantity <= 0 THEN 'no_quantity'
        WHEN NOT regexp_full_match(goods_code, '[^-]*(-[0-9]{1,4})?') THEN 'bad_pack'
        WHEN goods_code IS NOT NULL AND split_part(goods_code, '-', 1) IN (SELECT goods_code FROM goods) THEN 'kept'
        ELSE 'unknown_goods'
    END AS outcome,
    count(*) AS line_count, coalesce(sum(line.amount), 0)::DECIMAL(24, 2) AS amount
FROM (SELECT DISTINCT * FROM positions) line LEFT JOIN (SELECT DISTINCT * FROM purchases) receipt USING (uid_purchase)
GROUP BY 1, 2
