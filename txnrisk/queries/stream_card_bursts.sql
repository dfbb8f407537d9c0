-- Runs of at least three payments on a card, each less than 600 seconds after the one before.
WITH paid AS (SELECT DISTINCT TransactionID, TransactionDT, card1, TransactionAmt FROM train_transaction
              WHERE card1 IS NOT NULL AND TransactionDT IS NOT NULL),
starts AS (
  SELECT *, CASE WHEN TransactionDT - lag(TransactionDT) OVER (PARTITION BY card1 ORDER BY TransactionDT, TransactionID) < 600
                 THEN 0 ELSE 1 END AS start FROM paid),
bursts AS (SELECT *, sum(start) OVER (PARTITION BY card1 ORDER BY TransactionDT, TransactionID) AS burst FROM starts)
SELECT card1, min(TransactionDT) AS first_dt, max(TransactionDT) AS last_dt, count(*) AS transactions,
       coalesce(sum(CASE WHEN NOT isnan(TransactionAmt) THEN TransactionAmt END), 0) AS amount
FROM bursts GROUP BY card1, burst HAVING count(*) >= 3
