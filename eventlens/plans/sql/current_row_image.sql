-- Each order-item change with product_id read from its current row image.
SELECT seq, op, ts_ms, product_id FROM ({order_item_facts})
