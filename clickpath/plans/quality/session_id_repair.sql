-- uses: events_all
SELECT
    lost.user_id, lost.event_ts, lost.event_counter, lost.event,
    near.ga_session_id AS repaired_session_id,
    abs(near.event_ts - lost.event_ts) AS distance_micros
FROM events_all AS lost
LEFT JOIN (SELECT * FROM events_all WHERE ga_session_id IS NOT NULL) AS near
    ON near.user_id = lost.user_id AND abs(near.event_ts - lost.event_ts) <= 1800000000
WHERE lost.user_id IS NOT NULL AND lost.ga_session_id IS NULL
QUALIFY row_number() OVER (
    PARTITION BY lost.user_id, lost.event_ts, lost.event_counter
    ORDER BY distance_micros, near.event_ts, near.ga_session_id
) = 1
