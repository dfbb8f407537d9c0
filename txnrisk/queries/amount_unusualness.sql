-- How unusual each distinct train amount is for its card (card1) and card network (card4).
WITH t AS (SELECT DISTINCT * FROM train_transaction),
c1 AS (SELECT card1, avg(TransactionAmt) AS m, stddev_samp(TransactionAmt) AS s, count(TransactionID) AS n
       FROM t WHERE card1 IS NOT NULL GROUP BY card1),
c4 AS (SELECT card4, avg(TransactionAmt) AS m, stddev_samp(TransactionAmt) AS s, count(TransactionID) AS n
       FROM t WHERE card4 IS NOT NULL GROUP BY card4)
SELECT t.TransactionID,
       CASE WHEN c1.m = 0 THEN CASE WHEN t.TransactionAmt > 0 THEN 'Infinity'::DOUBLE WHEN t.TransactionAmt < 0 THEN '-Infinity'::DOUBLE END ELSE t.TransactionAmt / c1.m END AS amount_to_mean_card1,
       CASE WHEN c4.m = 0 THEN CASE WHEN t.TransactionAmt > 0 THEN 'Infinity'::DOUBLE WHEN t.TransactionAmt < 0 THEN '-Infinity'::DOUBLE END ELSE t.TransactionAmt / c4.m END AS amount_to_mean_card4,
       CASE WHEN c1.s = 0 THEN CASE WHEN t.TransactionAmt > 0 THEN 'Infinity'::DOUBLE WHEN t.TransactionAmt < 0 THEN '-Infinity'::DOUBLE END ELSE t.TransactionAmt / c1.s END AS amount_to_std_card1,
       CASE WHEN c4.s = 0 THEN CASE WHEN t.TransactionAmt > 0 THEN 'Infinity'::DOUBLE WHEN t.TransactionAmt < 0 THEN '-Infinity'::DOUBLE END ELSE t.TransactionAmt / c4.s END AS amount_to_std_card4,
       c1.n AS card1_count, c4.n AS card4_count
FROM t LEFT JOIN c1 ON t.card1 = c1.card1 LEFT JOIN c4 ON t.card4 = c4.card4
