-- uses: new_sessions
WITH paired AS (
    SELECT fresh, if(kept.user_id IS NULL, fresh, kept) AS began
    FROM new_sessions AS fresh
    LEFT JOIN stored_sessions AS kept
        ON (kept.user_id, kept.ga_session_id) = (fresh.user_id, fresh.ga_session_id)
        AND DATE '2025-03-06' - kept.date_ist IN (3, 4)
)
SELECT fresh.* REPLACE (
    began.session_start_ts AS session_start_ts,
    began.date_ist AS date_ist,
    began.session_with_item_view AS session_with_item_view,
    began.session_with_purchase AS session_with_purchase,
    began.purchase_value AS purchase_value,
    began.session_with_adds_to_cart AS session_with_adds_to_cart,
    began.add_to_cart_value AS add_to_cart_value,
    began.session_with_checkouts AS session_with_checkouts,
    began.checkout_value AS checkout_value,
    fresh.session_end_ts - began.session_start_ts AS session_duration_micros
)
FROM paired
