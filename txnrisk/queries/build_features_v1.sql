-- Feature set v1 rows of both splits.
WITH tr AS (SELECT *, split_part(P_emaildomain, '.', 1) AS P_emaildomain_first, CASE WHEN P_emaildomain IS NULL THEN NULL WHEN strpos(P_emaildomain, '.') > 0 THEN substr(P_emaildomain, strpos(P_emaildomain, '.') + 1) ELSE '' END AS P_emaildomain_rest, split_part(R_emaildomain, '.', 1) AS R_emaildomain_first, CASE WHEN R_emaildomain IS NULL THEN NULL WHEN strpos(R_emaildomain, '.') > 0 THEN substr(R_emaildomain, strpos(R_emaildomain, '.') + 1) ELSE '' END AS R_emaildomain_rest FROM (SELECT DISTINCT * FROM train_transaction)),
l AS (SELECT TransactionDT, TransactionID, 'ProductCD' AS column_name, ProductCD AS value FROM tr UNION ALL SELECT TransactionDT, TransactionID, 'card4' AS column_name, card4 AS value FROM tr UNION ALL SELECT TransactionDT, TransactionID, 'card6' AS column_name, card6 AS value FROM tr UNION ALL SELECT TransactionDT, TransactionID, 'P_emaildomain_first' AS column_name, P_emaildomain_first AS value FROM tr UNION ALL SELECT TransactionDT, TransactionID, 'P_emaildomain_rest' AS column_name, P_emaildomain_rest AS value FROM tr UNION ALL SELECT TransactionDT, TransactionID, 'R_emaildomain_first' AS column_name, R_emaildomain_first AS value FROM tr UNION ALL SELECT TransactionDT, TransactionID, 'R_emaildomain_rest' AS column_name, R_emaildomain_rest AS value FROM tr),
f AS (SELECT column_name, value, arg_min(TransactionID, (TransactionDT, TransactionID)) AS first_id,
             min((TransactionDT, TransactionID)) AS first_key
      FROM l GROUP BY column_name, value),
d AS (SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY first_key))::INTEGER AS code,
             first_id FROM f),
te AS (SELECT *, split_part(P_emaildomain, '.', 1) AS P_emaildomain_first, CASE WHEN P_emaildomain IS NULL THEN NULL WHEN strpos(P_emaildomain, '.') > 0 THEN substr(P_emaildomain, strpos(P_emaildomain, '.') + 1) ELSE '' END AS P_emaildomain_rest, split_part(R_emaildomain, '.', 1) AS R_emaildomain_first, CASE WHEN R_emaildomain IS NULL THEN NULL WHEN strpos(R_emaildomain, '.') > 0 THEN substr(R_emaildomain, strpos(R_emaildomain, '.') + 1) ELSE '' END AS R_emaildomain_rest FROM (SELECT DISTINCT * FROM test_transaction)),
b AS (SELECT 'train' AS split, *  FROM tr UNION ALL BY NAME SELECT 'test' AS split, * FROM te)
SELECT split, TransactionID, TransactionDT, TransactionAmt,
       COALESCE((SELECT d.code FROM d WHERE d.column_name = 'ProductCD' AND d.value IS NOT DISTINCT FROM b.ProductCD), CASE WHEN b.ProductCD IS NULL THEN -2 ELSE -1 END)::INTEGER AS ProductCD,
       card1, card2, card3,
       COALESCE((SELECT d.code FROM d WHERE d.column_name = 'card4' AND d.value IS NOT DISTINCT FROM b.card4), CASE WHEN b.card4 IS NULL THEN -2 ELSE -1 END)::INTEGER AS card4,
       card5,
       COALESCE((SELECT d.code FROM d WHERE d.column_name = 'card6' AND d.value IS NOT DISTINCT FROM b.card6), CASE WHEN b.card6 IS NULL THEN -2 ELSE -1 END)::INTEGER AS card6,
       addr1, addr2, dist1, dist2, isFraud,
       COALESCE((SELECT d.code FROM d WHERE d.column_name = 'P_emaildomain_first' AND d.value IS NOT DISTINCT FROM b.P_emaildomain_first), CASE WHEN b.P_emaildomain_first IS NULL THEN -2 ELSE -1 END)::INTEGER AS P_emaildomain_first,
       COALESCE((SELECT d.code FROM d WHERE d.column_name = 'P_emaildomain_rest' AND d.value IS NOT DISTINCT FROM b.P_emaildomain_rest), CASE WHEN b.P_emaildomain_rest IS NULL THEN -2 ELSE -1 END)::INTEGER AS P_emaildomain_rest,
       COALESCE((SELECT d.code FROM d WHERE d.column_name = 'R_emaildomain_first' AND d.value IS NOT DISTINCT FROM b.R_emaildomain_first), CASE WHEN b.R_emaildomain_first IS NULL THEN -2 ELSE -1 END)::INTEGER AS R_emaildomain_first,
       COALESCE((SELECT d.code FROM d WHERE d.column_name = 'R_emaildomain_rest' AND d.value IS NOT DISTINCT FROM b.R_emaildomain_rest), CASE WHEN b.R_emaildomain_rest IS NULL THEN -2 ELSE -1 END)::INTEGER AS R_emaildomain_rest
FROM b
