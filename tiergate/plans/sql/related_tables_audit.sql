WITH customers AS (
    SELECT c_custkey,
           CASE WHEN c_name IS NULL OR c_mktsegment IS NULL OR c_nationkey IS NULL
                     OR isnan(c_acctbal) IS NOT FALSE THEN 'Missing/Null Values'
                WHEN c_acctbal < 0 THEN 'Negative Amount'
                ELSE 'Clean'
           END AS outcome
    FROM customer
), placed AS (
    SELECT o_orderkey,
           CASE WHEN o_custkey IS NULL OR o_orderstatus IS NULL OR o_orderdate IS NULL
                     OR o_orderpriority IS NULL OR isnan(o_totalprice) IS NOT FALSE
                    THEN 'Missing/Null Values'
                WHEN o_totalprice < 0 THEN 'Negative Amount'
                WHEN parent.outcome IS NULL THEN 'Orphaned'
                WHEN parent.outcome <> 'Clean' THEN 'Parent Quarantined'
                ELSE 'Clean'
           END AS outcome
    FROM orders
    LEFT JOIN customers AS parent ON c_custkey = o_custkey
), lines AS (
    SELECT CASE WHEN l_partkey IS NULL OR l_suppkey IS NULL OR l_linenumber IS NULL
                     OR l_returnflag IS NULL OR l_linestatus IS NULL OR l_shipdate IS NULL
                     OR (isnan(l_quantity) OR isnan(l_extendedprice) OR isnan(l_discount)
                         OR isnan(l_tax)) IS NOT FALSE
                    THEN 'Missing/Null Values'
                WHEN l_quantity <= 0 THEN 'Invalid Quantity'
                WHEN l_extendedprice < 0 THEN 'Negative Amount'
                WHEN parent.outcome IS NULL THEN 'Orphaned'
                WHEN parent.outcome <> 'Clean' THEN 'Parent Quarantined'
                ELSE 'Clean'
           END AS outcome
    FROM lineitem
    LEFT JOIN placed AS parent ON o_orderkey = l_orderkey
)
SELECT 'customer' AS table_name, outcome, count(*) AS row_count FROM customers GROUP BY outcome
UNION ALL SELECT 'orders', outcome, count(*) FROM placed GROUP BY outcome
UNION ALL SELECT 'lineitem', outcome, count(*) FROM lines GROUP BY outcome
