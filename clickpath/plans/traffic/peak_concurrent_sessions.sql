-- A peak begins when some session opens, so only those instants are tried.
-- uses: new_sessions
WITH days AS (
    SELECT
        unnest(range((session_start_ts + 19800000000) // 86400000000, (session_end_ts + 19800000000) // 86400000000 + 1))
            AS day_number,
        session_start_ts, session_end_ts
    FROM new_sessions
),
spans AS (
    SELECT day_number, greatest(session_start_ts, day_number * 86400000000 - 19800000000) AS since, session_end_ts
    FROM days
),
instants AS (
    SELECT day_number, ts, any_value(opening) AS opening, count(*) AS now_open
    FROM (SELECT day_number, since AS ts, count(*) AS opening FROM spans GROUP BY ALL)
    JOIN spans USING (day_number)
    WHERE ts BETWEEN since AND session_end_ts
    GROUP BY ALL
)
SELECT
    DATE '1970-01-01' + CAST(day_number AS INTEGER) AS date_ist,
    CAST(sum(opening) AS BIGINT) AS open_sessions,
    max(now_open) AS peak_sessions,
    first(ts ORDER BY now_open DESC, ts) AS peak_ts
FROM instants
GROUP BY ALL
