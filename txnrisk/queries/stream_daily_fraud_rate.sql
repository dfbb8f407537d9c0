-- Final daily transaction and fraud counts of the train feed.
SELECT floor(TransactionDT / 86400)::BIGINT AS day, count(*) AS transactions,
       count(*) FILTER (WHERE isFraud = 1) AS frauds,
       (count(*) FILTER (WHERE isFraud = 1))::DOUBLE / count(*) AS fraud_rate
FROM (SELECT DISTINCT * FROM train_transaction) GROUP BY 1
