-- uses: prepared_features
SELECT * FROM prepared_features WHERE oper_day BETWEEN '2024-12-01' AND '2024-12-31'
