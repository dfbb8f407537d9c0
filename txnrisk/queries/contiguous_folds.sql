-- Five contiguous time folds, the first n mod 5 one row longer.
WITH t AS (SELECT DISTINCT * FROM train_transaction),
p AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS pos, count(*) OVER () AS n FROM t)
SELECT TransactionID, TransactionDT, isFraud, (CASE WHEN pos < (n % 5) * (n // 5 + 1) THEN pos // (n // 5 + 1)
            ELSE (n % 5) + (pos - (n % 5) * (n // 5 + 1)) // (n // 5) END)::INTEGER AS fold FROM p
