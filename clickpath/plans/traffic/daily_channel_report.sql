-- uses: new_sessions
SELECT
    date_ist, session_type, ep_source, ep_medium, ep_campaign,
    count(*) AS sessions,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (session_with_adds_to_cart = 1) AS cart_sessions,
    count(*) FILTER (session_with_checkouts = 1) AS checkout_sessions,
    count(*) FILTER (session_with_purchase = 1) AS purchase_sessions,
    coalesce(sum(purchase_value), 0) AS revenue,
    avg(session_with_purchase) AS conversion_rate,
    avg(session_duration_micros) / 1e6 AS mean_duration_seconds
FROM new_sessions
GROUP BY ALL
