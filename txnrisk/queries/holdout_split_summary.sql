-- Size, frauds, fraud rate and time range of the holdout parts.
WITH t AS (SELECT DISTINCT * FROM train_transaction),
p AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS pos, count(*) OVER () AS n FROM t), s AS (SELECT *, CASE WHEN pos < floor((1.0::DOUBLE - 0.26::DOUBLE) * n::DOUBLE) THEN 'train' ELSE 'valid' END AS part FROM p)
SELECT part, count(*) AS rows, count(*) FILTER (WHERE isFraud = 1) AS frauds,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE isFraud = 1))::DOUBLE / count(*) END AS fraud_rate,
       min(TransactionDT) AS first_dt, max(TransactionDT) AS last_dt FROM s GROUP BY part
