-- Identity records read, keyless, re-sent and written per split, with conflicting keys and orphan records.
SELECT 'train' AS split, (SELECT count(*) FROM train_identity) AS rows_read,
       (SELECT count(*) FROM train_identity WHERE TransactionID IS NULL) AS rows_invalid,
       (SELECT count(*) FROM train_identity WHERE TransactionID IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM train_identity WHERE TransactionID IS NOT NULL)) AS rows_repeated,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM train_identity WHERE TransactionID IS NOT NULL)) AS rows_written,
       (SELECT count(*) FROM (SELECT TransactionID FROM (SELECT DISTINCT * FROM train_identity WHERE TransactionID IS NOT NULL)
          GROUP BY TransactionID HAVING count(*) > 1)) AS conflicting_keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM train_identity WHERE TransactionID IS NOT NULL) i
          WHERE NOT EXISTS (SELECT 1 FROM train_transaction t WHERE t.TransactionID = i.TransactionID)) AS orphan_records
UNION ALL
SELECT 'test' AS split, (SELECT count(*) FROM test_identity) AS rows_read,
       (SELECT count(*) FROM test_identity WHERE TransactionID IS NULL) AS rows_invalid,
       (SELECT count(*) FROM test_identity WHERE TransactionID IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM test_identity WHERE TransactionID IS NOT NULL)) AS rows_repeated,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM test_identity WHERE TransactionID IS NOT NULL)) AS rows_written,
       (SELECT count(*) FROM (SELECT TransactionID FROM (SELECT DISTINCT * FROM test_identity WHERE TransactionID IS NOT NULL)
          GROUP BY TransactionID HAVING count(*) > 1)) AS conflicting_keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM test_identity WHERE TransactionID IS NOT NULL) i
          WHERE NOT EXISTS (SELECT 1 FROM test_transaction t WHERE t.TransactionID = i.TransactionID)) AS orphan_records
