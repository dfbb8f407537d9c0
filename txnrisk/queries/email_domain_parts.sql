-- Mail domains split at the first dot, per split and distinct transaction.
SELECT 'train' AS split, TransactionID, split_part(P_emaildomain, '.', 1) AS P_emaildomain_first, CASE WHEN P_emaildomain IS NULL THEN NULL WHEN strpos(P_emaildomain, '.') > 0 THEN substr(P_emaildomain, strpos(P_emaildomain, '.') + 1) ELSE '' END AS P_emaildomain_rest, split_part(R_emaildomain, '.', 1) AS R_emaildomain_first, CASE WHEN R_emaildomain IS NULL THEN NULL WHEN strpos(R_emaildomain, '.') > 0 THEN substr(R_emaildomain, strpos(R_emaildomain, '.') + 1) ELSE '' END AS R_emaildomain_rest FROM (SELECT DISTINCT * FROM train_transaction)
UNION ALL
SELECT 'test' AS split, TransactionID, split_part(P_emaildomain, '.', 1) AS P_emaildomain_first, CASE WHEN P_emaildomain IS NULL THEN NULL WHEN strpos(P_emaildomain, '.') > 0 THEN substr(P_emaildomain, strpos(P_emaildomain, '.') + 1) ELSE '' END AS P_emaildomain_rest, split_part(R_emaildomain, '.', 1) AS R_emaildomain_first, CASE WHEN R_emaildomain IS NULL THEN NULL WHEN strpos(R_emaildomain, '.') > 0 THEN substr(R_emaildomain, strpos(R_emaildomain, '.') + 1) ELSE '' END AS R_emaildomain_rest FROM (SELECT DISTINCT * FROM test_transaction)
