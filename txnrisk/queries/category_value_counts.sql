-- Distinct train transactions per non-null value of five raw categorical columns, most frequent first.
WITH t AS (SELECT DISTINCT * FROM train_transaction),
l AS (SELECT 'ProductCD' AS column_name, ProductCD AS value FROM t UNION ALL SELECT 'card4', card4 FROM t
      UNION ALL SELECT 'card6', card6 FROM t UNION ALL SELECT 'P_emaildomain', P_emaildomain FROM t
      UNION ALL SELECT 'R_emaildomain', R_emaildomain FROM t),
c AS (SELECT column_name, value, count(*) AS row_count FROM l WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value COLLATE C))::INTEGER AS rank
FROM c
