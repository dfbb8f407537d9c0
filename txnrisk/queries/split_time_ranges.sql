-- Time range, size, day count and fraud count of each split.
SELECT 'train' AS split, min(TransactionDT) AS first_dt, max(TransactionDT) AS last_dt, count(*) AS transactions,
       count(DISTINCT floor(TransactionDT / 86400)) AS days, count(*) FILTER (WHERE isFraud = 1) AS frauds
FROM (SELECT DISTINCT * FROM train_transaction)
UNION ALL
SELECT 'test', min(TransactionDT), max(TransactionDT), count(*), count(DISTINCT floor(TransactionDT / 86400)), NULL
FROM (SELECT DISTINCT * FROM test_transaction)
