-- uses: event_items
WITH held AS (
    SELECT user_id, ga_session_id, item_id, count(*) OVER (PARTITION BY item_id) AS own
    FROM event_items
    WHERE event = 'view_item' AND user_id IS NOT NULL AND ga_session_id IS NOT NULL AND item_id NOT IN ('', '(not set)')
    GROUP BY user_id, ga_session_id, item_id
)
SELECT
    a.item_id,
    CAST(row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id) AS INTEGER) AS item_rank,
    b.item_id AS other_item_id,
    count(*) AS sessions,
    count(*) * (SELECT count(DISTINCT (user_id, ga_session_id)) FROM held) / (a.own * b.own) AS lift
FROM held AS a
JOIN held AS b ON a.user_id = b.user_id AND a.ga_session_id = b.ga_session_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.own, b.own
QUALIFY item_rank <= 10
