-- uses: new_sessions, event_details
WITH RECURSIVE steps (step, event) AS (
    VALUES (1, 'view_item'), (2, 'add_to_cart'), (3, 'begin_checkout'), (4, 'purchase')
),
reached AS (
    SELECT user_id, ga_session_id, session_type, 0 AS step, session_start_ts AS reached_ts, CAST(0 AS BIGINT) AS took
    FROM new_sessions
    UNION ALL
    SELECT r.user_id, r.ga_session_id, r.session_type, steps.step, min(e.event_ts), min(e.event_ts - r.reached_ts)
    FROM reached AS r
    JOIN steps ON steps.step = r.step + 1
    JOIN event_details AS e
        ON e.user_id = r.user_id AND e.ga_session_id = r.ga_session_id
        AND e.event = steps.event AND e.event_ts >= r.reached_ts
    GROUP BY ALL
),
counted AS (SELECT session_type, step, count(*) AS n, avg(took) / 1e6 AS mean_seconds FROM reached GROUP BY ALL)
SELECT
    kinds.session_type, steps.step, steps.event,
    coalesce(here.n, 0) AS sessions,
    sessions / earlier.n AS step_rate,
    here.mean_seconds
FROM (SELECT session_type, unnest([1, 2, 3, 4]) AS step FROM counted WHERE counted.step = 0) AS kinds
JOIN steps ON steps.step = kinds.step
LEFT JOIN counted AS here ON here.session_type = kinds.session_type AND here.step = steps.step
LEFT JOIN counted AS earlier ON earlier.session_type = kinds.session_type AND earlier.step = steps.step - 1
