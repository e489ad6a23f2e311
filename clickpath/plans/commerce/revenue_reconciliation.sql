-- uses: typed_events, new_sessions, transactions
WITH compared AS (
    SELECT
        p.user_id, p.ga_session_id, s.user_id IS NOT NULL AS has_session,
        s.purchase_value AS session_revenue,
        count(t.transaction_id) AS orders,
        sum(t.revenue) AS known_revenue
    FROM (SELECT DISTINCT user_id, ga_session_id FROM typed_events WHERE event = 'purchase') AS p
    LEFT JOIN new_sessions AS s ON s.user_id = p.user_id AND s.ga_session_id = p.ga_session_id
    LEFT JOIN transactions AS t
        ON t.user_id IS NOT DISTINCT FROM p.user_id AND t.ga_session_id IS NOT DISTINCT FROM p.ga_session_id
    GROUP BY ALL
)
SELECT
    user_id, ga_session_id, session_revenue, orders,
    coalesce(known_revenue, 0) AS order_revenue,
    order_revenue - coalesce(session_revenue, 0) AS difference,
    CASE
        WHEN NOT has_session THEN 'no_session'
        WHEN orders = 0 THEN 'no_order'
        WHEN orders > 1 THEN 'several_orders'
        WHEN session_revenue IS NULL OR known_revenue IS NULL THEN 'missing_value'
        WHEN abs(difference) > 0.005 THEN 'differs'
        ELSE 'agrees'
    END AS status
FROM compared
