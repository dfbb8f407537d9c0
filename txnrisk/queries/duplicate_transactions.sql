-- Keys delivered more than once per split: copies and distinct versions.
SELECT 'train' AS split, TransactionID, count(*) AS copies, count(DISTINCT t) AS versions
FROM train_transaction t GROUP BY TransactionID HAVING count(*) > 1
UNION ALL
SELECT 'test' AS split, TransactionID, count(*) AS copies, count(DISTINCT t) AS versions
FROM test_transaction t GROUP BY TransactionID HAVING count(*) > 1
