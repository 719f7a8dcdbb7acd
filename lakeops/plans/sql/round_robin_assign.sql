-- Orders numbered by key dealt to customers numbered by key: item n goes to target ((n - 1) mod N) + 1.
WITH items AS (SELECT o_orderkey, row_number() OVER (ORDER BY o_orderkey) AS item_no FROM orders),
targets AS (SELECT c_custkey, row_number() OVER (ORDER BY c_custkey) AS target_no FROM customer),
n AS (SELECT count(*) AS n FROM customer)
SELECT i.o_orderkey, i.item_no::BIGINT AS item_no, t.c_custkey
FROM items i, n JOIN targets t ON t.target_no = ((i.item_no - 1) % n.n) + 1
