-- Page views per item in every one-hour window sliding by five minutes:
-- a view in the 5-minute pane starting at p counts in the windows ending
-- at p + 5 min, p + 10 min, ..., p + 60 min.
SELECT make_timestamp(pane + k * 300000000) AS window_end, item_id, CAST(sum(n) AS BIGINT) AS views
FROM (
    SELECT item_id, epoch_us(ts) - epoch_us(ts) % 300000000 AS pane, count(*) AS n
    FROM ({page_view_events})
    GROUP BY ALL
), range(1, 13) AS t(k)
GROUP BY ALL
