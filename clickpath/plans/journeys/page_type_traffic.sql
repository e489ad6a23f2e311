-- uses: typed_events
SELECT
    date_ist, page_type,
    count(*) AS events,
    count(*) FILTER (event = 'page_view') AS page_views,
    count(*) FILTER (external_page_referral) AS own_referrals,
    count(DISTINCT user_id) AS users
FROM typed_events
GROUP BY ALL
