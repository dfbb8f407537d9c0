-- Final per-card transaction and fraud counts of the train feed.
SELECT card1, count(*) AS transactions, count(*) FILTER (WHERE isFraud = 1) AS frauds
FROM (SELECT DISTINCT * FROM train_transaction) WHERE card1 IS NOT NULL GROUP BY card1
