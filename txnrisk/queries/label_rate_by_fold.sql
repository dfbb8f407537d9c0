-- Size, frauds, fraud rate and time range of each contiguous fold.
WITH t AS (SELECT DISTINCT * FROM train_transaction),
p AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS pos, count(*) OVER () AS n FROM t), s AS (SELECT *, (CASE WHEN pos < (n % 5) * (n // 5 + 1) THEN pos // (n // 5 + 1)
            ELSE (n % 5) + (pos - (n % 5) * (n // 5 + 1)) // (n // 5) END)::INTEGER AS fold FROM p)
SELECT fold, count(*) AS rows, count(*) FILTER (WHERE isFraud = 1) AS frauds,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE isFraud = 1))::DOUBLE / count(*) END AS fraud_rate,
       min(TransactionDT) AS first_dt, max(TransactionDT) AS last_dt FROM s GROUP BY fold
