-- Orders whose priority is one the reader holds, counted per order status.
SELECT o_orderstatus, count(*)::BIGINT AS "count" FROM orders
WHERE trim(o_orderpriority) IN ('1-URGENT', '4-NOT SPECIFIED') GROUP BY 1
