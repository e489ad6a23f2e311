-- uses: new_sessions, events_all
WITH delivered_once AS (
    SELECT user_id, ga_session_id, event_ts, event, page_location, max(engagement_time_msec) AS engagement_time_msec
    FROM events_all
    GROUP BY ALL
),
attention AS (
    SELECT
        user_id, ga_session_id,
        coalesce(sum(engagement_time_msec), 0) / 1000 AS seconds,
        count(*) FILTER (event = 'page_view') AS page_views
    FROM delivered_once
    GROUP BY ALL
)
SELECT
    date_ist, session_type,
    count(*) AS sessions,
    count(*) FILTER (seconds >= 10 OR page_views >= 2 OR session_with_purchase = 1) AS engaged_sessions,
    engaged_sessions / sessions AS engagement_rate,
    avg(seconds) AS mean_engaged_seconds
FROM new_sessions
JOIN attention USING (user_id, ga_session_id)
GROUP BY date_ist, session_type
