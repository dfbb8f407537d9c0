-- The 100 train transactions with the largest amount relative to their card's mean amount.
WITH t AS (SELECT DISTINCT * FROM train_transaction),
c AS (SELECT card1, avg(TransactionAmt) AS m FROM t WHERE card1 IS NOT NULL GROUP BY card1),
r AS (SELECT t.TransactionID, t.card1, t.TransactionAmt, CASE WHEN c.m = 0 THEN CASE WHEN t.TransactionAmt > 0 THEN 'Infinity'::DOUBLE WHEN t.TransactionAmt < 0 THEN '-Infinity'::DOUBLE END ELSE t.TransactionAmt / c.m END AS ratio
      FROM t JOIN c ON t.card1 = c.card1)
SELECT (row_number() OVER (ORDER BY ratio DESC, TransactionID))::INTEGER AS rank, TransactionID, card1, TransactionAmt, ratio
FROM r WHERE ratio IS NOT NULL ORDER BY ratio DESC, TransactionID LIMIT 100
