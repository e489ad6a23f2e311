-- uses: new_sessions, session_details
SELECT DISTINCT user_id, ga_session_id, event, value
FROM (
    SELECT
        user_id, ga_session_id,
        unnest(['view_item', 'purchase', 'add_to_cart', 'begin_checkout']) AS event,
        unnest([NULL, fresh.purchase_value, fresh.add_to_cart_value, fresh.checkout_value]) AS value,
        unnest([
            fresh.session_with_item_view > merged.session_with_item_view,
            fresh.session_with_purchase > merged.session_with_purchase,
            fresh.session_with_adds_to_cart > merged.session_with_adds_to_cart,
            fresh.session_with_checkouts > merged.session_with_checkouts
        ]) AS is_lost
    FROM new_sessions AS fresh
    JOIN session_details AS merged USING (user_id, ga_session_id)
)
WHERE is_lost
