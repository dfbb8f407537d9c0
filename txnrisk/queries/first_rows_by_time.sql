-- The first 10,000 train transactions in time order, flagged when the full identity table has the key.
WITH t AS (SELECT DISTINCT * FROM train_transaction), f AS (SELECT * FROM t ORDER BY TransactionDT, TransactionID LIMIT 10000)
SELECT TransactionID, TransactionDT, TransactionAmt, isFraud,
       EXISTS (SELECT 1 FROM train_identity i WHERE i.TransactionID = f.TransactionID) AS has_identity
FROM f
