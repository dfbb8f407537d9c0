-- Cards that share a device and region in their frauds, and all that these connect, by repeated steps to other cards.
WITH RECURSIVE frauds AS (
  SELECT DISTINCT TransactionID, card1, addr1, TransactionAmt FROM train_transaction
  WHERE isFraud = 1 AND card1 IS NOT NULL),
places AS (
  SELECT DISTINCT f.card1, i.DeviceInfo, f.addr1 FROM frauds f JOIN train_identity i USING (TransactionID)
  WHERE i.DeviceInfo IS NOT NULL AND f.addr1 IS NOT NULL AND NOT isnan(f.addr1)),
links AS (
  SELECT DISTINCT a.card1, b.card1 AS other FROM places a JOIN places b USING (DeviceInfo, addr1) WHERE a.card1 <> b.card1),
reached AS (
  SELECT card1, other FROM links
  UNION
  SELECT r.card1, l.other FROM reached r JOIN links l ON l.card1 = r.other),
members AS (SELECT card1, min(other) AS ring FROM reached GROUP BY card1),
losses AS (
  SELECT card1, count(*) AS frauds, sum(CASE WHEN isnan(TransactionAmt) THEN 0 ELSE TransactionAmt END) AS amount
  FROM frauds GROUP BY card1),
rings AS (
  SELECT ring, count(*) AS ring_cards, sum(frauds) AS ring_frauds, coalesce(sum(amount), 0) AS ring_amount
  FROM members JOIN losses USING (card1) GROUP BY ring)
SELECT card1, ring, ring_cards, ring_frauds, ring_amount FROM members JOIN rings USING (ring)
