-- uses: new_sessions, events_all
SELECT
    nullif(lower(regexp_extract(e.page_referrer, '://([^/?#:]*)', 1)), '') AS referrer_host,
    count(*) AS sessions,
    count(DISTINCT s.user_id) AS users,
    count(*) FILTER (e.external_page_referral) AS own_referrals,
    count(*) FILTER (s.session_with_purchase = 1) AS purchase_sessions,
    coalesce(sum(s.purchase_value), 0) AS revenue
FROM new_sessions AS s
JOIN events_all AS e
    ON e.user_id = s.user_id AND e.event_ts = s.session_start_ts AND e.event_counter = s.event_counter
GROUP BY ALL
