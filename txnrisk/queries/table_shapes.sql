-- Row and column counts of every raw table as stored.
SELECT 'train_transaction' AS table_name, (SELECT count(*) FROM train_transaction) AS row_count,
       (SELECT count(*) FROM (DESCRIBE train_transaction))::INTEGER AS column_count
UNION ALL SELECT 'test_transaction', (SELECT count(*) FROM test_transaction), (SELECT count(*) FROM (DESCRIBE test_transaction))::INTEGER
UNION ALL SELECT 'train_identity', (SELECT count(*) FROM train_identity), (SELECT count(*) FROM (DESCRIBE train_identity))::INTEGER
UNION ALL SELECT 'test_identity', (SELECT count(*) FROM test_identity), (SELECT count(*) FROM (DESCRIBE test_identity))::INTEGER
UNION ALL SELECT 'sample_submission', (SELECT count(*) FROM sample_submission), (SELECT count(*) FROM (DESCRIBE sample_submission))::INTEGER
