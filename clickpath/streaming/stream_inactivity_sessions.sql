-- uses: typed_events
WITH paced AS (
    SELECT user_id, event, event_ts, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
    FROM typed_events
    WHERE user_id IS NOT NULL
)
SELECT
    user_id,
    min(event_ts) AS session_start_ts,
    max(event_ts) AS session_end_ts,
    count(*) AS events,
    count(*) FILTER (event = 'page_view') AS page_views,
    bool_or(event = 'purchase') AS has_purchase
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY event_ts) AS breaks FROM paced)
GROUP BY user_id, breaks
