-- The three most viewed items per window, ties to the larger item id.
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, views
FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id DESC) AS rank
    FROM ({sliding_item_views})
)
WHERE rank <= 3
