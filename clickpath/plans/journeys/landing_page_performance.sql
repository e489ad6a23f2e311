-- uses: new_sessions, time_on_page, clean_urls
SELECT
    clean_url AS landing_url,
    session_type,
    count(*) AS sessions,
    count(*) FILTER (coalesce(visits, 0) <= 1) AS bounces,
    bounces / sessions AS bounce_rate,
    count(*) FILTER (session_with_purchase = 1) AS purchase_sessions,
    coalesce(sum(purchase_value), 0) AS revenue,
    median(session_duration_micros) AS median_duration_micros
FROM new_sessions
LEFT JOIN (SELECT user_id, ga_session_id, count(*) AS visits FROM time_on_page GROUP BY ALL) USING (user_id, ga_session_id)
LEFT JOIN clean_urls ON url = landing_page
GROUP BY clean_url, session_type
