WITH entries AS (
    SELECT ecommerce.transaction_id, generate_subscripts(items, 1) AS place, unnest(items) AS item
    FROM ga4_events
    WHERE event_name = 'purchase' AND ecommerce.transaction_id NOT IN ('', '(not set)')
)
SELECT
    product_id,
    count(DISTINCT transaction_id) AS orders,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    coalesce(sum(price * quantity), 0) AS revenue
FROM (SELECT DISTINCT transaction_id, place, item.item_variant, item.price, item.quantity FROM entries WHERE item IS NOT NULL)
LEFT JOIN product_variants ON CAST(variant_id AS VARCHAR) = item_variant
GROUP BY ALL
