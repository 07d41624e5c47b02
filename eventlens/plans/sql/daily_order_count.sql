-- Per day: inserts minus deletes after the day's last update (all of them if none).
WITH facts AS ({order_item_facts}),
resets AS (SELECT day, max(seq) AS reset_at FROM facts WHERE op = 'UPDATE' GROUP BY day)
SELECT day, CAST(sum(CASE WHEN reset_at IS NULL OR seq > reset_at
                          THEN CASE op WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END
                          ELSE 0 END) AS BIGINT) AS orders
FROM facts LEFT JOIN resets USING (day)
GROUP BY day
