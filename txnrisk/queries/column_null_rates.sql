-- Share of NULL values in every column of every raw table.
SELECT 'train_transaction' AS table_name, column_name, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS null_fraction FROM (SELECT column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM train_transaction) s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) GROUP BY column_name
UNION ALL
SELECT 'test_transaction' AS table_name, column_name, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS null_fraction FROM (SELECT column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM test_transaction) s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) GROUP BY column_name
UNION ALL
SELECT 'train_identity' AS table_name, column_name, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS null_fraction FROM (SELECT column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM train_identity) s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) GROUP BY column_name
UNION ALL
SELECT 'test_identity' AS table_name, column_name, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS null_fraction FROM (SELECT column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM test_identity) s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) GROUP BY column_name
UNION ALL
SELECT 'sample_submission' AS table_name, column_name, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS null_fraction FROM (SELECT column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM sample_submission) s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) GROUP BY column_name
