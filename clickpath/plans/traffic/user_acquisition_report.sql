-- uses: user_details, session_details, unique_pages
WITH sessions AS (
    SELECT user_id, ga_session_id, max(session_with_purchase) AS bought, max(purchase_value) AS value,
        count(*) OVER (PARTITION BY user_id) AS of_user
    FROM session_details
    GROUP BY user_id, ga_session_id
),
visits AS (SELECT user_id, ga_session_id, count(*) AS visits FROM unique_pages GROUP BY ALL)
SELECT
    traffic_source, traffic_medium, traffic_name,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (first_visit_event_flag = 1) AS first_visit_users,
    count(DISTINCT user_id) FILTER (of_user > 1) AS repeat_users,
    count(DISTINCT user_id) FILTER (bought = 1) AS buyers,
    count(*) AS sessions,
    CAST(coalesce(sum(visits.visits), 0) AS BIGINT) AS page_visits,
    coalesce(sum(value), 0) AS revenue,
    revenue / users AS revenue_per_user
FROM (SELECT DISTINCT * EXCLUDE (ga_session_id) FROM user_details)
JOIN sessions USING (user_id)
LEFT JOIN visits USING (user_id, ga_session_id)
GROUP BY traffic_source, traffic_medium, traffic_name
