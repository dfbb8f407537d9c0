-- Distinct train transactions left-joined to distinct train identity records.
WITH t AS (SELECT DISTINCT * FROM train_transaction), i AS (SELECT DISTINCT * FROM train_identity WHERE TransactionID IS NOT NULL)
SELECT t.TransactionID, t.TransactionDT, t.TransactionAmt, t.card1, i.id_02, i.DeviceType, i.DeviceInfo,
       i.TransactionID IS NOT NULL AS has_identity
FROM t LEFT JOIN i ON t.TransactionID = i.TransactionID
