-- Exact sample sizes for negative fractions 0.05 .. 0.95 of the fit part.
WITH t AS (SELECT DISTINCT * FROM train_transaction),
p AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS pos, count(*) OVER () AS n FROM t), f AS (SELECT * FROM p WHERE CASE WHEN pos < floor((1.0::DOUBLE - 0.26::DOUBLE) * n::DOUBLE) THEN 'train' ELSE 'valid' END = 'train'),
c AS (SELECT count(*) FILTER (WHERE isFraud = 1) AS positives, count(*) FILTER (WHERE isFraud = 0) AS N FROM f),
s AS (SELECT q::DOUBLE * 0.05::DOUBLE AS perc FROM range(1, 20) r(q))
SELECT perc, positives, round_even(perc * N::DOUBLE, 0)::BIGINT AS negatives,
       positives + round_even(perc * N::DOUBLE, 0)::BIGINT AS sample_rows
FROM s, c
