-- Null share, top-value share (null counts as a value) and distinct count of every joined column, per split.
SELECT 'train' AS split, column_name, row_count::BIGINT AS row_count, coalesce(nulls, 0)::DOUBLE / row_count AS null_fraction,
       top::DOUBLE / row_count AS top_share, distinct_count::BIGINT AS distinct_count FROM (SELECT column_name, sum(n) AS row_count, sum(n) FILTER (WHERE value IS NULL) AS nulls,
               max(n) AS top, count(value) AS distinct_count
        FROM (SELECT column_name, value, count(*) AS n FROM (SELECT column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT t.*, i.* EXCLUDE (TransactionID) FROM (SELECT DISTINCT * FROM train_transaction) t LEFT JOIN (SELECT DISTINCT * FROM train_identity WHERE TransactionID IS NOT NULL) i ON t.TransactionID = i.TransactionID)) s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) GROUP BY column_name, value)
        GROUP BY column_name)
UNION ALL
SELECT 'test' AS split, column_name, row_count::BIGINT AS row_count, coalesce(nulls, 0)::DOUBLE / row_count AS null_fraction,
       top::DOUBLE / row_count AS top_share, distinct_count::BIGINT AS distinct_count FROM (SELECT column_name, sum(n) AS row_count, sum(n) FILTER (WHERE value IS NULL) AS nulls,
               max(n) AS top, count(value) AS distinct_count
        FROM (SELECT column_name, value, count(*) AS n FROM (SELECT column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT t.*, i.* EXCLUDE (TransactionID) FROM (SELECT DISTINCT * FROM test_transaction) t LEFT JOIN (SELECT DISTINCT * FROM test_identity WHERE TransactionID IS NOT NULL) i ON t.TransactionID = i.TransactionID)) s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) GROUP BY column_name, value)
        GROUP BY column_name)
