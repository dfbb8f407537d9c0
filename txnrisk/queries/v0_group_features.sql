-- Feature set v0 group features on the joined train rows: ratios to the card1 / card4 group mean and
-- sample deviation of five values, and group sizes for card1, card2, card4.
WITH t AS (SELECT DISTINCT * FROM train_transaction), i AS (SELECT DISTINCT * FROM train_identity WHERE TransactionID IS NOT NULL),
j AS (SELECT t.*, i.* EXCLUDE (TransactionID) FROM t LEFT JOIN i ON t.TransactionID = i.TransactionID),
g_card1 AS (SELECT card1, avg(TransactionAmt) AS TransactionAmt_m, stddev_samp(TransactionAmt) AS TransactionAmt_s, avg(id_02) AS id_02_m, stddev_samp(id_02) AS id_02_s, avg(D15) AS D15_m, stddev_samp(D15) AS D15_s, avg(dist1) AS dist1_m, stddev_samp(dist1) AS dist1_s, avg(D4) AS D4_m, stddev_samp(D4) AS D4_s FROM j WHERE card1 IS NOT NULL GROUP BY card1),
g_card4 AS (SELECT card4, avg(TransactionAmt) AS TransactionAmt_m, stddev_samp(TransactionAmt) AS TransactionAmt_s, avg(id_02) AS id_02_m, stddev_samp(id_02) AS id_02_s, avg(D15) AS D15_m, stddev_samp(D15) AS D15_s, avg(dist1) AS dist1_m, stddev_samp(dist1) AS dist1_s, avg(D4) AS D4_m, stddev_samp(D4) AS D4_s FROM j WHERE card4 IS NOT NULL GROUP BY card4),
n_card1 AS (SELECT card1, count(TransactionID) AS n FROM j WHERE card1 IS NOT NULL GROUP BY card1),
n_card2 AS (SELECT card2, count(TransactionID) AS n FROM j WHERE card2 IS NOT NULL GROUP BY card2),
n_card4 AS (SELECT card4, count(TransactionID) AS n FROM j WHERE card4 IS NOT NULL GROUP BY card4)
SELECT j.TransactionID,
       CASE WHEN g_card1.TransactionAmt_m = 0 THEN CASE WHEN j.TransactionAmt > 0 THEN 'Infinity'::DOUBLE WHEN j.TransactionAmt < 0 THEN '-Infinity'::DOUBLE END ELSE j.TransactionAmt / g_card1.TransactionAmt_m END AS TransactionAmt_to_mean_card1,
       CASE WHEN g_card4.TransactionAmt_m = 0 THEN CASE WHEN j.TransactionAmt > 0 THEN 'Infinity'::DOUBLE WHEN j.TransactionAmt < 0 THEN '-Infinity'::DOUBLE END ELSE j.TransactionAmt / g_card4.TransactionAmt_m END AS TransactionAmt_to_mean_card4,
       CASE WHEN g_card1.TransactionAmt_s = 0 THEN CASE WHEN j.TransactionAmt > 0 THEN 'Infinity'::DOUBLE WHEN j.TransactionAmt < 0 THEN '-Infinity'::DOUBLE END ELSE j.TransactionAmt / g_card1.TransactionAmt_s END AS TransactionAmt_to_std_card1,
       CASE WHEN g_card4.TransactionAmt_s = 0 THEN CASE WHEN j.TransactionAmt > 0 THEN 'Infinity'::DOUBLE WHEN j.TransactionAmt < 0 THEN '-Infinity'::DOUBLE END ELSE j.TransactionAmt / g_card4.TransactionAmt_s END AS TransactionAmt_to_std_card4,
       CASE WHEN g_card1.id_02_m = 0 THEN CASE WHEN j.id_02 > 0 THEN 'Infinity'::DOUBLE WHEN j.id_02 < 0 THEN '-Infinity'::DOUBLE END ELSE j.id_02 / g_card1.id_02_m END AS id_02_to_mean_card1,
       CASE WHEN g_card4.id_02_m = 0 THEN CASE WHEN j.id_02 > 0 THEN 'Infinity'::DOUBLE WHEN j.id_02 < 0 THEN '-Infinity'::DOUBLE END ELSE j.id_02 / g_card4.id_02_m END AS id_02_to_mean_card4,
       CASE WHEN g_card1.id_02_s = 0 THEN CASE WHEN j.id_02 > 0 THEN 'Infinity'::DOUBLE WHEN j.id_02 < 0 THEN '-Infinity'::DOUBLE END ELSE j.id_02 / g_card1.id_02_s END AS id_02_to_std_card1,
       CASE WHEN g_card4.id_02_s = 0 THEN CASE WHEN j.id_02 > 0 THEN 'Infinity'::DOUBLE WHEN j.id_02 < 0 THEN '-Infinity'::DOUBLE END ELSE j.id_02 / g_card4.id_02_s END AS id_02_to_std_card4,
       CASE WHEN g_card1.D15_m = 0 THEN CASE WHEN j.D15 > 0 THEN 'Infinity'::DOUBLE WHEN j.D15 < 0 THEN '-Infinity'::DOUBLE END ELSE j.D15 / g_card1.D15_m END AS D15_to_mean_card1,
       CASE WHEN g_card4.D15_m = 0 THEN CASE WHEN j.D15 > 0 THEN 'Infinity'::DOUBLE WHEN j.D15 < 0 THEN '-Infinity'::DOUBLE END ELSE j.D15 / g_card4.D15_m END AS D15_to_mean_card4,
       CASE WHEN g_card1.D15_s = 0 THEN CASE WHEN j.D15 > 0 THEN 'Infinity'::DOUBLE WHEN j.D15 < 0 THEN '-Infinity'::DOUBLE END ELSE j.D15 / g_card1.D15_s END AS D15_to_std_card1,
       CASE WHEN g_card4.D15_s = 0 THEN CASE WHEN j.D15 > 0 THEN 'Infinity'::DOUBLE WHEN j.D15 < 0 THEN '-Infinity'::DOUBLE END ELSE j.D15 / g_card4.D15_s END AS D15_to_std_card4,
       CASE WHEN g_card1.dist1_m = 0 THEN CASE WHEN j.dist1 > 0 THEN 'Infinity'::DOUBLE WHEN j.dist1 < 0 THEN '-Infinity'::DOUBLE END ELSE j.dist1 / g_card1.dist1_m END AS dist1_to_mean_card1,
       CASE WHEN g_card4.dist1_m = 0 THEN CASE WHEN j.dist1 > 0 THEN 'Infinity'::DOUBLE WHEN j.dist1 < 0 THEN '-Infinity'::DOUBLE END ELSE j.dist1 / g_card4.dist1_m END AS dist1_to_mean_card4,
       CASE WHEN g_card1.dist1_s = 0 THEN CASE WHEN j.dist1 > 0 THEN 'Infinity'::DOUBLE WHEN j.dist1 < 0 THEN '-Infinity'::DOUBLE END ELSE j.dist1 / g_card1.dist1_s END AS dist1_to_std_card1,
       CASE WHEN g_card4.dist1_s = 0 THEN CASE WHEN j.dist1 > 0 THEN 'Infinity'::DOUBLE WHEN j.dist1 < 0 THEN '-Infinity'::DOUBLE END ELSE j.dist1 / g_card4.dist1_s END AS dist1_to_std_card4,
       CASE WHEN g_card1.D4_m = 0 THEN CASE WHEN j.D4 > 0 THEN 'Infinity'::DOUBLE WHEN j.D4 < 0 THEN '-Infinity'::DOUBLE END ELSE j.D4 / g_card1.D4_m END AS D4_to_mean_card1,
       CASE WHEN g_card4.D4_m = 0 THEN CASE WHEN j.D4 > 0 THEN 'Infinity'::DOUBLE WHEN j.D4 < 0 THEN '-Infinity'::DOUBLE END ELSE j.D4 / g_card4.D4_m END AS D4_to_mean_card4,
       CASE WHEN g_card1.D4_s = 0 THEN CASE WHEN j.D4 > 0 THEN 'Infinity'::DOUBLE WHEN j.D4 < 0 THEN '-Infinity'::DOUBLE END ELSE j.D4 / g_card1.D4_s END AS D4_to_std_card1,
       CASE WHEN g_card4.D4_s = 0 THEN CASE WHEN j.D4 > 0 THEN 'Infinity'::DOUBLE WHEN j.D4 < 0 THEN '-Infinity'::DOUBLE END ELSE j.D4 / g_card4.D4_s END AS D4_to_std_card4,
       n_card1.n AS card1_count, n_card2.n AS card2_count, n_card4.n AS card4_count
FROM j LEFT JOIN g_card1 ON j.card1 = g_card1.card1 LEFT JOIN g_card4 ON j.card4 = g_card4.card4
LEFT JOIN n_card1 ON j.card1 = n_card1.card1 LEFT JOIN n_card2 ON j.card2 = n_card2.card2
LEFT JOIN n_card4 ON j.card4 = n_card4.card4
