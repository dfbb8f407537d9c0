-- Distinct transactions per time value in each split.
SELECT 'train' AS split, TransactionDT, count(*) AS row_count FROM (SELECT DISTINCT * FROM train_transaction) GROUP BY TransactionDT
UNION ALL
SELECT 'test' AS split, TransactionDT, count(*) AS row_count FROM (SELECT DISTINCT * FROM test_transaction) GROUP BY TransactionDT
