-- Non-null test categorical values never seen in train (same column), with their test transaction counts.
WITH tr AS (SELECT *, split_part(P_emaildomain, '.', 1) AS P_emaildomain_first, CASE WHEN P_emaildomain IS NULL THEN NULL WHEN strpos(P_emaildomain, '.') > 0 THEN substr(P_emaildomain, strpos(P_emaildomain, '.') + 1) ELSE '' END AS P_emaildomain_rest, split_part(R_emaildomain, '.', 1) AS R_emaildomain_first, CASE WHEN R_emaildomain IS NULL THEN NULL WHEN strpos(R_emaildomain, '.') > 0 THEN substr(R_emaildomain, strpos(R_emaildomain, '.') + 1) ELSE '' END AS R_emaildomain_rest FROM (SELECT DISTINCT * FROM train_transaction)), te AS (SELECT *, split_part(P_emaildomain, '.', 1) AS P_emaildomain_first, CASE WHEN P_emaildomain IS NULL THEN NULL WHEN strpos(P_emaildomain, '.') > 0 THEN substr(P_emaildomain, strpos(P_emaildomain, '.') + 1) ELSE '' END AS P_emaildomain_rest, split_part(R_emaildomain, '.', 1) AS R_emaildomain_first, CASE WHEN R_emaildomain IS NULL THEN NULL WHEN strpos(R_emaildomain, '.') > 0 THEN substr(R_emaildomain, strpos(R_emaildomain, '.') + 1) ELSE '' END AS R_emaildomain_rest FROM (SELECT DISTINCT * FROM test_transaction)),
a AS (SELECT 'ProductCD' AS column_name, ProductCD AS value FROM tr UNION ALL SELECT 'card4' AS column_name, card4 AS value FROM tr UNION ALL SELECT 'card6' AS column_name, card6 AS value FROM tr UNION ALL SELECT 'P_emaildomain_first' AS column_name, P_emaildomain_first AS value FROM tr UNION ALL SELECT 'P_emaildomain_rest' AS column_name, P_emaildomain_rest AS value FROM tr UNION ALL SELECT 'R_emaildomain_first' AS column_name, R_emaildomain_first AS value FROM tr UNION ALL SELECT 'R_emaildomain_rest' AS column_name, R_emaildomain_rest AS value FROM tr), b AS (SELECT TransactionID, 'ProductCD' AS column_name, ProductCD AS value FROM te UNION ALL SELECT TransactionID, 'card4' AS column_name, card4 AS value FROM te UNION ALL SELECT TransactionID, 'card6' AS column_name, card6 AS value FROM te UNION ALL SELECT TransactionID, 'P_emaildomain_first' AS column_name, P_emaildomain_first AS value FROM te UNION ALL SELECT TransactionID, 'P_emaildomain_rest' AS column_name, P_emaildomain_rest AS value FROM te UNION ALL SELECT TransactionID, 'R_emaildomain_first' AS column_name, R_emaildomain_first AS value FROM te UNION ALL SELECT TransactionID, 'R_emaildomain_rest' AS column_name, R_emaildomain_rest AS value FROM te)
SELECT column_name, value, count(DISTINCT TransactionID) AS test_rows
FROM b WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.column_name = b.column_name AND a.value = b.value)
GROUP BY column_name, value
