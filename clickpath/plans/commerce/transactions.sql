-- uses: typed_events
SELECT
    delivered.ecommerce.transaction_id AS transaction_id,
    user_id, ga_session_id, date_ist,
    event_ts AS purchase_ts,
    max(delivered.ecommerce.purchase_revenue) OVER reported AS revenue,
    count(*) OVER reported AS reports
FROM typed_events
WHERE event = 'purchase' AND transaction_id NOT IN ('', '(not set)')
WINDOW reported AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (reported ORDER BY event_ts, user_id NULLS LAST, ga_session_id NULLS LAST) = 1
