-- Time holdout: the first floor(0.74 n) transactions fit, the rest validate.
WITH t AS (SELECT DISTINCT * FROM train_transaction),
p AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS pos, count(*) OVER () AS n FROM t)
SELECT TransactionID, TransactionDT, isFraud, CASE WHEN pos < floor((1.0::DOUBLE - 0.26::DOUBLE) * n::DOUBLE) THEN 'train' ELSE 'valid' END AS part FROM p
