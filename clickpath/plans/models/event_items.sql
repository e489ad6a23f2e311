-- uses: numbered_events
WITH entries AS (
    SELECT
        date_ist, user_id, ga_session_id, event, event_ts, event_counter,
        CAST(generate_subscripts(delivered.items, 1) AS INTEGER) AS item_position,
        unnest(delivered.items) AS item,
        delivered.ecommerce.transaction_id AS transaction_id
    FROM numbered_events
)
SELECT
    * EXCLUDE (item, transaction_id),
    item.*,
    item.price * item.quantity AS line_value,
    transaction_id
FROM entries
