-- First-appearance codes of the seven v1 categorical columns over train in (time, key) order.
WITH tr AS (SELECT *, split_part(P_emaildomain, '.', 1) AS P_emaildomain_first, CASE WHEN P_emaildomain IS NULL THEN NULL WHEN strpos(P_emaildomain, '.') > 0 THEN substr(P_emaildomain, strpos(P_emaildomain, '.') + 1) ELSE '' END AS P_emaildomain_rest, split_part(R_emaildomain, '.', 1) AS R_emaildomain_first, CASE WHEN R_emaildomain IS NULL THEN NULL WHEN strpos(R_emaildomain, '.') > 0 THEN substr(R_emaildomain, strpos(R_emaildomain, '.') + 1) ELSE '' END AS R_emaildomain_rest FROM (SELECT DISTINCT * FROM train_transaction)),
l AS (SELECT TransactionDT, TransactionID, 'ProductCD' AS column_name, ProductCD AS value FROM tr UNION ALL SELECT TransactionDT, TransactionID, 'card4' AS column_name, card4 AS value FROM tr UNION ALL SELECT TransactionDT, TransactionID, 'card6' AS column_name, card6 AS value FROM tr UNION ALL SELECT TransactionDT, TransactionID, 'P_emaildomain_first' AS column_name, P_emaildomain_first AS value FROM tr UNION ALL SELECT TransactionDT, TransactionID, 'P_emaildomain_rest' AS column_name, P_emaildomain_rest AS value FROM tr UNION ALL SELECT TransactionDT, TransactionID, 'R_emaildomain_first' AS column_name, R_emaildomain_first AS value FROM tr UNION ALL SELECT TransactionDT, TransactionID, 'R_emaildomain_rest' AS column_name, R_emaildomain_rest AS value FROM tr),
f AS (SELECT column_name, value, arg_min(TransactionID, (TransactionDT, TransactionID)) AS first_id,
             min((TransactionDT, TransactionID)) AS first_key
      FROM l GROUP BY column_name, value),
d AS (SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY first_key))::INTEGER AS code,
             first_id FROM f)
SELECT column_name, value, code, first_id FROM d
