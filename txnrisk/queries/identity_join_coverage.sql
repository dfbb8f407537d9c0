-- How distinct transactions and distinct identity records match per split.
SELECT 'train' AS split, * FROM (SELECT count(*) FILTER (WHERE t.k IS NOT NULL) AS transactions,
        count(*) FILTER (WHERE t.k IS NOT NULL AND r.n > 0) AS with_identity,
        sum(CASE WHEN t.k IS NOT NULL THEN greatest(coalesce(r.n, 0), 1) ELSE 0 END)::BIGINT AS joined_rows,
        sum(CASE WHEN t.k IS NULL THEN r.n ELSE 0 END)::BIGINT AS orphan_records,
        count(*) FILTER (WHERE r.n >= 2) AS conflicting_keys
 FROM (SELECT DISTINCT TransactionID AS k FROM train_transaction) t
 FULL OUTER JOIN (SELECT TransactionID AS k, count(*) AS n FROM (SELECT DISTINCT * FROM train_identity
                  WHERE TransactionID IS NOT NULL) GROUP BY TransactionID) r ON t.k = r.k)
UNION ALL
SELECT 'test' AS split, * FROM (SELECT count(*) FILTER (WHERE t.k IS NOT NULL) AS transactions,
        count(*) FILTER (WHERE t.k IS NOT NULL AND r.n > 0) AS with_identity,
        sum(CASE WHEN t.k IS NOT NULL THEN greatest(coalesce(r.n, 0), 1) ELSE 0 END)::BIGINT AS joined_rows,
        sum(CASE WHEN t.k IS NULL THEN r.n ELSE 0 END)::BIGINT AS orphan_records,
        count(*) FILTER (WHERE r.n >= 2) AS conflicting_keys
 FROM (SELECT DISTINCT TransactionID AS k FROM test_transaction) t
 FULL OUTER JOIN (SELECT TransactionID AS k, count(*) AS n FROM (SELECT DISTINCT * FROM test_identity
                  WHERE TransactionID IS NOT NULL) GROUP BY TransactionID) r ON t.k = r.k)
