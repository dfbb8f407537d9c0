-- Joined columns with at most one distinct non-null value in train or in test.
WITH a AS (SELECT column_name, distinct_count FROM (SELECT column_name, sum(n) AS row_count, sum(n) FILTER (WHERE value IS NULL) AS nulls,
               max(n) AS top, count(value) AS distinct_count
        FROM (SELECT column_name, value, count(*) AS n FROM (SELECT column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT t.*, i.* EXCLUDE (TransactionID) FROM (SELECT DISTINCT * FROM train_transaction) t LEFT JOIN (SELECT DISTINCT * FROM train_identity WHERE TransactionID IS NOT NULL) i ON t.TransactionID = i.TransactionID)) s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) GROUP BY column_name, value)
        GROUP BY column_name)),
     b AS (SELECT column_name, distinct_count FROM (SELECT column_name, sum(n) AS row_count, sum(n) FILTER (WHERE value IS NULL) AS nulls,
               max(n) AS top, count(value) AS distinct_count
        FROM (SELECT column_name, value, count(*) AS n FROM (SELECT column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT t.*, i.* EXCLUDE (TransactionID) FROM (SELECT DISTINCT * FROM test_transaction) t LEFT JOIN (SELECT DISTINCT * FROM test_identity WHERE TransactionID IS NOT NULL) i ON t.TransactionID = i.TransactionID)) s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) GROUP BY column_name, value)
        GROUP BY column_name))
SELECT a.column_name, a.distinct_count <= 1 AS one_value_train, b.distinct_count <= 1 AS one_value_test
FROM a JOIN b ON a.column_name = b.column_name
WHERE a.distinct_count <= 1 OR b.distinct_count <= 1
