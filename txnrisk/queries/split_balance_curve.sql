-- Fraud rate before and after each of 100 candidate time cuts.
WITH t AS (SELECT DISTINCT * FROM train_transaction),
p AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS pos, count(*) OVER () AS n FROM t),
steps AS (SELECT s::INTEGER AS step, s::DOUBLE * 0.01::DOUBLE AS perc FROM range(100) r(s)),
tot AS (SELECT max(n) AS n, sum(isFraud) AS frauds FROM p),
c AS (SELECT step, perc, floor(perc * tot.n::DOUBLE)::BIGINT AS idx, tot.n, tot.frauds,
             (SELECT coalesce(sum(isFraud), 0) FROM p WHERE p.pos < floor(perc * tot.n::DOUBLE)) AS tf
      FROM steps, tot),
v AS (SELECT step, perc, idx, CASE WHEN idx > 0 THEN tf::DOUBLE / idx END AS train,
             CASE WHEN n - idx > 0 THEN (frauds - tf)::DOUBLE / (n - idx) END AS valid, n - idx AS valid_rows FROM c)
SELECT step, perc, idx, train, valid, abs(train - valid) AS diff FROM v
