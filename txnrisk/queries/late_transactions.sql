-- Transactions keyed after a transaction with a later event time, per split.
SELECT 'train' AS split, TransactionID, TransactionDT, max_earlier_dt, max_earlier_dt - TransactionDT AS delay
FROM (SELECT TransactionID, TransactionDT, max(TransactionDT) OVER (ORDER BY TransactionID
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_dt FROM (SELECT DISTINCT * FROM train_transaction)) WHERE max_earlier_dt > TransactionDT
UNION ALL
SELECT 'test' AS split, TransactionID, TransactionDT, max_earlier_dt, max_earlier_dt - TransactionDT AS delay
FROM (SELECT TransactionID, TransactionDT, max(TransactionDT) OVER (ORDER BY TransactionID
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_dt FROM (SELECT DISTINCT * FROM test_transaction)) WHERE max_earlier_dt > TransactionDT
