-- Final clean table of the train feed: one row per valid key.
SELECT DISTINCT TransactionID, TransactionDT, TransactionAmt, isFraud FROM train_transaction
WHERE TransactionID IS NOT NULL AND TransactionDT IS NOT NULL AND TransactionAmt IS NOT NULL
