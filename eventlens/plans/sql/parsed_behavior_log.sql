-- Well-formed behaviour lines as typed rows: five comma-separated fields,
-- strict integers, seconds within years 1970-9999, known kinds upper-cased.
SELECT log_offset, user_id, item_id, category_id, behavior, ts
FROM (
    SELECT
        log_offset,
        len(p) AS n_fields,
        CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS item_id,
        CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS category_id,
        CASE lower(p[4]) WHEN 'pv' THEN 'PV' WHEN 'buy' THEN 'BUY' WHEN 'cart' THEN 'CART'
                         WHEN 'fav' THEN 'FAV' END AS behavior,
        CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS seconds,
        CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]+')
              AND TRY_CAST(p[5] AS BIGINT) BETWEEN 0 AND 253402300799
             THEN make_timestamp(TRY_CAST(p[5] AS BIGINT) * 1000000) END AS ts
    FROM (SELECT log_offset, string_split(line, ',') AS p FROM behavior_log)
)
WHERE n_fields >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND seconds IS NOT NULL AND ts IS NOT NULL
