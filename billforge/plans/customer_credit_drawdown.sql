-- A 150,000.00 credit per customer spent over the customer's 1998 order lines.
WITH l AS (
  SELECT o.o_custkey, CAST(li.l_extendedprice AS DECIMAL(21,2)) AS b,
    li.l_orderkey, li.l_linenumber, li.l_partkey, li.l_suppkey, li.l_extendedprice
  FROM lineitem li JOIN orders o ON li.l_orderkey = o.o_orderkey
  WHERE li.l_shipdate >= TIMESTAMP '1998-01-01' AND li.l_shipdate < TIMESTAMP '1999-01-01'
    AND li.l_extendedprice IS NOT NULL AND o.o_custkey IS NOT NULL
), w AS (
  SELECT *, sum(b) OVER (PARTITION BY o_custkey ORDER BY l_orderkey, l_linenumber, l_partkey, l_suppkey, l_extendedprice
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM l
), p AS (
  SELECT *, max(run) OVER (PARTITION BY o_custkey ORDER BY l_orderkey, l_linenumber, l_partkey, l_suppkey, l_extendedprice
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak FROM w
)
SELECT o_custkey, count(*) AS lines, CAST(sum(b) AS DECIMAL(21,2)) AS cost,
  CAST(sum(CASE WHEN peak IS NULL OR peak < 150000.00 THEN least(b, 150000.00 - (run - b)) ELSE 0 END) AS DECIMAL(21,2)) AS credit,
  CAST(sum(b) - sum(CASE WHEN peak IS NULL OR peak < 150000.00 THEN least(b, 150000.00 - (run - b)) ELSE 0 END) AS DECIMAL(21,2)) AS balance
FROM p GROUP BY o_custkey
