-- Fraud history of each transaction's card and payer mail domain from train labels at least 30 days old.
WITH train AS (SELECT DISTINCT TransactionID, TransactionDT, card1, P_emaildomain, isFraud FROM train_transaction),
asked AS (
  SELECT 'train' AS split, TransactionID, TransactionDT, card1, P_emaildomain FROM train
  UNION ALL
  SELECT DISTINCT 'test', TransactionID, TransactionDT, card1, P_emaildomain FROM test_transaction),
card AS (
  SELECT a.split, a.TransactionID, count(*) AS known, count(*) FILTER (t.isFraud = 1) AS frauds
  FROM asked a JOIN train t ON t.card1 = a.card1 AND t.TransactionDT <= a.TransactionDT - 2592000 GROUP BY ALL),
times AS (
  SELECT P_emaildomain, TransactionDT - 2592000 AS moment, 0 AS known, 0 AS frauds FROM asked
  UNION ALL SELECT P_emaildomain, TransactionDT, 1, CASE WHEN isFraud = 1 THEN 1 ELSE 0 END FROM train),
domain AS (
  SELECT DISTINCT P_emaildomain, moment, sum(known) OVER past AS known, sum(frauds) OVER past AS frauds
  FROM times WHERE P_emaildomain IS NOT NULL
  WINDOW past AS (PARTITION BY P_emaildomain ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT a.split, a.TransactionID,
  CASE WHEN a.card1 IS NOT NULL THEN coalesce(c.known, 0) END AS card1_known,
  CASE WHEN a.card1 IS NOT NULL THEN coalesce(c.frauds, 0) END AS card1_frauds,
  c.frauds / c.known AS card1_fraud_rate,
  d.known AS P_emaildomain_known, d.frauds AS P_emaildomain_frauds,
  CASE WHEN d.known > 0 THEN d.frauds / d.known END AS P_emaildomain_fraud_rate
FROM asked a LEFT JOIN card c USING (split, TransactionID)
LEFT JOIN domain d ON d.P_emaildomain = a.P_emaildomain AND d.moment = a.TransactionDT - 2592000
