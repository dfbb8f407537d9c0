-- Rows read, invalid, repeated and written per split.
WITH r AS (SELECT 'train' AS split, TransactionID, TransactionDT, TransactionAmt, isFraud FROM train_transaction
           UNION ALL SELECT 'test', TransactionID, TransactionDT, TransactionAmt, NULL FROM test_transaction),
f AS (SELECT *, coalesce(TransactionID IS NULL OR TransactionDT IS NULL OR TransactionAmt IS NULL OR TransactionAmt < 0
             OR (split = 'train' AND NOT coalesce(isFraud IN (0, 1), false)), true) AS bad FROM r)
SELECT split, count(*) AS rows_read, count(*) FILTER (WHERE bad) AS rows_invalid,
       count(*) FILTER (WHERE NOT bad) - count(DISTINCT TransactionID) FILTER (WHERE NOT bad) AS rows_repeated,
       count(DISTINCT TransactionID) FILTER (WHERE NOT bad) AS rows_written
FROM f GROUP BY split
