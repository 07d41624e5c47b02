-- Distinct page-view users per epoch-aligned hour.
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000 + 3600000000) AS window_end,
       count(DISTINCT user_id) AS visitors
FROM ({page_view_events})
GROUP BY ALL
