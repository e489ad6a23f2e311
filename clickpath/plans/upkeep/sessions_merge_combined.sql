-- uses: new_sessions
SELECT * EXCLUDE (is_stored) REPLACE (
    max(session_end_ts) OVER halves AS session_end_ts,
    max(session_with_item_view) OVER halves AS session_with_item_view,
    max(session_with_purchase) OVER halves AS session_with_purchase,
    max(purchase_value) OVER halves AS purchase_value,
    max(session_with_adds_to_cart) OVER halves AS session_with_adds_to_cart,
    max(add_to_cart_value) OVER halves AS add_to_cart_value,
    max(session_with_checkouts) OVER halves AS session_with_checkouts,
    max(checkout_value) OVER halves AS checkout_value,
    max(session_end_ts) OVER halves - session_start_ts AS session_duration_micros
)
FROM (SELECT *, false AS is_stored FROM new_sessions UNION ALL SELECT *, true FROM stored_sessions) AS pool
WINDOW halves AS (PARTITION BY user_id, ga_session_id)
QUALIFY row_number() OVER (halves ORDER BY session_start_ts, is_stored, pool.session_end_ts DESC) = 1
