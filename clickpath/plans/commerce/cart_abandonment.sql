-- uses: event_items
WITH additions AS (
    SELECT user_id, ga_session_id, item_id, min(event_ts) AS added_ts
    FROM event_items
    WHERE event = 'add_to_cart' AND user_id IS NOT NULL AND ga_session_id IS NOT NULL AND item_id NOT IN ('', '(not set)')
    GROUP BY ALL
)
SELECT
    a.*,
    min(p.event_ts) AS purchased_ts,
    CASE
        WHEN count(p.event_ts) = 0 THEN 'abandoned'
        WHEN bool_or(p.ga_session_id = a.ga_session_id) THEN 'same_session'
        ELSE 'recovered'
    END AS outcome
FROM additions AS a
LEFT JOIN (SELECT * FROM event_items WHERE event = 'purchase') AS p
    ON p.user_id = a.user_id AND p.item_id = a.item_id AND p.event_ts - a.added_ts BETWEEN 0 AND 604800000000
GROUP BY ALL
