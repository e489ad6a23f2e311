-- uses: new_sessions, event_details
WITH paced AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id, ga_session_id ORDER BY event_ts) AS pause
    FROM event_details
),
facts AS (
    SELECT
        user_id, ga_session_id,
        count(DISTINCT event_ts) FILTER (event = 'session_start') AS starts,
        min(event_ts) FILTER (event = 'session_start') AS started,
        max(pause) AS pause
    FROM paced
    GROUP BY ALL
),
overlapping AS (
    SELECT DISTINCT a.user_id, a.ga_session_id, true AS shares_time
    FROM new_sessions AS a
    JOIN new_sessions AS b
        ON a.user_id = b.user_id AND a.ga_session_id <> b.ga_session_id
        AND a.session_start_ts <= b.session_end_ts AND b.session_start_ts <= a.session_end_ts
),
findings AS (
    SELECT
        user_id, ga_session_id,
        unnest([
            if(starts = 0, 'no_start_event', NULL),
            if(starts > 1, 'repeated_start', NULL),
            if(started > session_start_ts, 'events_before_start', NULL),
            if(session_duration_micros = 0, 'zero_duration', NULL),
            if(session_duration_micros > 86400000000, 'over_one_day', NULL),
            if(pause > 1800000000, 'long_pause', NULL),
            if(shares_time, 'overlaps_session', NULL)
        ]) AS problem,
        session_start_ts, session_duration_micros
    FROM new_sessions
    JOIN facts USING (user_id, ga_session_id)
    LEFT JOIN overlapping USING (user_id, ga_session_id)
)
SELECT * FROM findings WHERE problem IS NOT NULL
