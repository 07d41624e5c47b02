-- Decoded shop.order_items changes: one per (topic, seq), tombstones and
-- unknown ops left out; product_id from the after image, else before.
SELECT seq, op, ts_ms, product_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day
FROM (
    SELECT seq,
           CASE json_extract_string(value, '$.op') WHEN 'r' THEN 'INSERT' WHEN 'c' THEN 'INSERT'
                WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' END AS op,
           TRY_CAST(json_extract(value, '$.ts_ms') AS BIGINT) AS ts_ms,
           CASE WHEN json_extract(value, '$.after') IS NOT NULL AND json_extract(value, '$.after') <> 'null'
                THEN json_extract_string(value, '$.after.product_id')
                ELSE json_extract_string(value, '$.before.product_id') END AS product_id
    FROM (SELECT DISTINCT ON (topic, seq) * FROM order_changes WHERE value IS NOT NULL)
    WHERE split_part(topic, '.', 2) = 'shop' AND split_part(topic, '.', 3) = 'order_items'
)
WHERE op IS NOT NULL AND ts_ms IS NOT NULL
