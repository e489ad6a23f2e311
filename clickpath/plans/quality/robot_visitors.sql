-- uses: typed_events, new_sessions
WITH paced AS (
    SELECT user_id, count(*) OVER (PARTITION BY user_id ORDER BY event_ts RANGE 59999999 PRECEDING) AS in_minute
    FROM (SELECT DISTINCT user_id, event, event_ts FROM typed_events WHERE user_id IS NOT NULL)
)
SELECT
    user_id,
    count(*) AS actions,
    max(in_minute) AS peak_per_minute,
    max(longest) AS longest_session_micros,
    (peak_per_minute > 60 OR longest_session_micros > 43200000000) IS TRUE AS is_robot
FROM paced
LEFT JOIN (SELECT user_id, max(session_duration_micros) AS longest FROM new_sessions GROUP BY ALL) USING (user_id)
GROUP BY user_id
