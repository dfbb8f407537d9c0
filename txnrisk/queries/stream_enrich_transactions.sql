-- Final left join of the train feed with the identity feed.
WITH t AS (SELECT DISTINCT * FROM train_transaction), i AS (SELECT DISTINCT * FROM train_identity WHERE TransactionID IS NOT NULL)
SELECT t.TransactionID, t.TransactionDT, i.id_02, i.DeviceType, i.DeviceInfo
FROM t LEFT JOIN i ON t.TransactionID = i.TransactionID
