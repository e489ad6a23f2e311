-- uses: typed_events
SELECT
    user_id,
    min(user_first_touch_timestamp) AS first_touch_ts,
    min(event_ts) FILTER (event = 'first_visit') AS first_visit_ts,
    count(DISTINCT event_ts) FILTER (event = 'first_visit') AS first_visits,
    CASE
        WHEN first_touch_ts IS NULL AND first_visit_ts IS NULL THEN 'missing_both'
        WHEN first_visit_ts IS NULL THEN 'missing_first_visit'
        WHEN first_touch_ts IS NULL THEN 'missing_first_touch'
        WHEN CAST(make_timestamp(first_touch_ts) + INTERVAL 330 MINUTE AS DATE)
            < min(date_ist) FILTER (event = 'first_visit') THEN 'older_first_touch'
        WHEN first_visits = 1 AND first_touch_ts = first_visit_ts THEN 'good'
        ELSE 'mismatch'
    END AS user_case
FROM typed_events
WHERE user_id IS NOT NULL
GROUP BY user_id
