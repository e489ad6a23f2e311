-- uses: event_items
WITH looked_at AS (
    SELECT
        item_id,
        count(DISTINCT (user_id, ga_session_id)) FILTER (event = 'view_item') AS view_sessions,
        count(DISTINCT (user_id, ga_session_id)) FILTER (event = 'add_to_cart') AS cart_sessions
    FROM event_items
    WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL
    GROUP BY ALL
),
sold AS (
    SELECT item_id, count(DISTINCT transaction_id) AS orders, sum(quantity) AS units, sum(line_value) AS revenue
    FROM (
        SELECT item_id, transaction_id, item_position, max(quantity) AS quantity, max(line_value) AS line_value
        FROM event_items
        WHERE event = 'purchase' AND transaction_id NOT IN ('', '(not set)')
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    product_id, product_title,
    coalesce(view_sessions, 0) AS view_sessions,
    coalesce(cart_sessions, 0) AS cart_sessions,
    coalesce(orders, 0) AS orders,
    CAST(coalesce(units, 0) AS BIGINT) AS units,
    coalesce(revenue, 0) AS revenue
FROM (
    SELECT product_id, CAST(product_id AS VARCHAR) AS item_id, min(product_title) AS product_title
    FROM product_variants
    GROUP BY ALL
)
LEFT JOIN looked_at USING (item_id)
LEFT JOIN sold USING (item_id)
