-- Per-card train activity.
WITH t AS (SELECT DISTINCT * FROM train_transaction)
SELECT card1, count(*) AS transactions, avg(TransactionAmt) AS amount_mean, stddev_samp(TransactionAmt) AS amount_std,
       count(*) FILTER (WHERE isFraud = 1) AS frauds,
       (count(*) FILTER (WHERE isFraud = 1))::DOUBLE / count(*) AS fraud_rate,
       min(TransactionDT) AS first_dt, max(TransactionDT) AS last_dt
FROM t WHERE card1 IS NOT NULL GROUP BY card1
