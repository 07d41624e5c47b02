-- Per day: inserts minus deletes; updates change nothing.
SELECT day, CAST(sum(CASE op WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END) AS BIGINT) AS orders
FROM ({order_item_facts})
GROUP BY day
