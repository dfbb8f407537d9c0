-- Count, mean, deviation, extremes and interpolated quartiles of numeric base columns.
WITH t AS (SELECT DISTINCT * FROM train_transaction)
SELECT 'TransactionAmt' AS column_name, count(TransactionAmt) AS count, avg(TransactionAmt::DOUBLE) AS mean, stddev_samp(TransactionAmt::DOUBLE) AS std, min(TransactionAmt::DOUBLE) AS min, quantile_cont(TransactionAmt::DOUBLE, 0.25) AS q25, quantile_cont(TransactionAmt::DOUBLE, 0.5) AS q50, quantile_cont(TransactionAmt::DOUBLE, 0.75) AS q75, max(TransactionAmt::DOUBLE) AS max FROM t
UNION ALL
SELECT 'card1' AS column_name, count(card1) AS count, avg(card1::DOUBLE) AS mean, stddev_samp(card1::DOUBLE) AS std, min(card1::DOUBLE) AS min, quantile_cont(card1::DOUBLE, 0.25) AS q25, quantile_cont(card1::DOUBLE, 0.5) AS q50, quantile_cont(card1::DOUBLE, 0.75) AS q75, max(card1::DOUBLE) AS max FROM t
UNION ALL
SELECT 'card2' AS column_name, count(card2) AS count, avg(card2::DOUBLE) AS mean, stddev_samp(card2::DOUBLE) AS std, min(card2::DOUBLE) AS min, quantile_cont(card2::DOUBLE, 0.25) AS q25, quantile_cont(card2::DOUBLE, 0.5) AS q50, quantile_cont(card2::DOUBLE, 0.75) AS q75, max(card2::DOUBLE) AS max FROM t
UNION ALL
SELECT 'card3' AS column_name, count(card3) AS count, avg(card3::DOUBLE) AS mean, stddev_samp(card3::DOUBLE) AS std, min(card3::DOUBLE) AS min, quantile_cont(card3::DOUBLE, 0.25) AS q25, quantile_cont(card3::DOUBLE, 0.5) AS q50, quantile_cont(card3::DOUBLE, 0.75) AS q75, max(card3::DOUBLE) AS max FROM t
UNION ALL
SELECT 'card5' AS column_name, count(card5) AS count, avg(card5::DOUBLE) AS mean, stddev_samp(card5::DOUBLE) AS std, min(card5::DOUBLE) AS min, quantile_cont(card5::DOUBLE, 0.25) AS q25, quantile_cont(card5::DOUBLE, 0.5) AS q50, quantile_cont(card5::DOUBLE, 0.75) AS q75, max(card5::DOUBLE) AS max FROM t
UNION ALL
SELECT 'addr1' AS column_name, count(addr1) AS count, avg(addr1::DOUBLE) AS mean, stddev_samp(addr1::DOUBLE) AS std, min(addr1::DOUBLE) AS min, quantile_cont(addr1::DOUBLE, 0.25) AS q25, quantile_cont(addr1::DOUBLE, 0.5) AS q50, quantile_cont(addr1::DOUBLE, 0.75) AS q75, max(addr1::DOUBLE) AS max FROM t
UNION ALL
SELECT 'addr2' AS column_name, count(addr2) AS count, avg(addr2::DOUBLE) AS mean, stddev_samp(addr2::DOUBLE) AS std, min(addr2::DOUBLE) AS min, quantile_cont(addr2::DOUBLE, 0.25) AS q25, quantile_cont(addr2::DOUBLE, 0.5) AS q50, quantile_cont(addr2::DOUBLE, 0.75) AS q75, max(addr2::DOUBLE) AS max FROM t
UNION ALL
SELECT 'dist1' AS column_name, count(dist1) AS count, avg(dist1::DOUBLE) AS mean, stddev_samp(dist1::DOUBLE) AS std, min(dist1::DOUBLE) AS min, quantile_cont(dist1::DOUBLE, 0.25) AS q25, quantile_cont(dist1::DOUBLE, 0.5) AS q50, quantile_cont(dist1::DOUBLE, 0.75) AS q75, max(dist1::DOUBLE) AS max FROM t
UNION ALL
SELECT 'dist2' AS column_name, count(dist2) AS count, avg(dist2::DOUBLE) AS mean, stddev_samp(dist2::DOUBLE) AS std, min(dist2::DOUBLE) AS min, quantile_cont(dist2::DOUBLE, 0.25) AS q25, quantile_cont(dist2::DOUBLE, 0.5) AS q50, quantile_cont(dist2::DOUBLE, 0.75) AS q75, max(dist2::DOUBLE) AS max FROM t
