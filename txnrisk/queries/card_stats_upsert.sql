-- Per-card statistics of all distinct train transactions (what the merged table must equal).
SELECT card1, count(*) AS transactions, sum(TransactionAmt) AS amount_sum, avg(TransactionAmt) AS amount_mean,
       stddev_samp(TransactionAmt) AS amount_std, max(TransactionDT) AS last_dt
FROM (SELECT DISTINCT * FROM train_transaction) WHERE card1 IS NOT NULL GROUP BY card1
