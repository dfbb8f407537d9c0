-- Zero-based position of each distinct train transaction in (time, key) order, and the count.
WITH t AS (SELECT DISTINCT * FROM train_transaction),
p AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS pos, count(*) OVER () AS n FROM t)
SELECT TransactionID, TransactionDT, pos::BIGINT AS pos, n::BIGINT AS n FROM p
