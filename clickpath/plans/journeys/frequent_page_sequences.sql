-- Grows each pattern by the earliest later visit of every type.
-- uses: time_on_page, new_sessions
WITH RECURSIVE held AS (
    SELECT user_id, ga_session_id, page_type AS pattern, 1 AS pattern_length, min(visit_num) AS ends_at
    FROM time_on_page
    GROUP BY ALL
    UNION ALL
    SELECT user_id, ga_session_id, pattern || '>' || page_type, pattern_length + 1, min(visit_num)
    FROM held
    JOIN time_on_page USING (user_id, ga_session_id)
    WHERE visit_num > ends_at AND pattern_length < 4
    GROUP BY ALL
)
SELECT
    pattern, pattern_length,
    count(*) AS sessions,
    count(*) / (SELECT count(*) FROM time_on_page WHERE visit_num = 1) AS support,
    count(*) FILTER (session_with_purchase = 1) AS purchase_sessions
FROM held
JOIN new_sessions USING (user_id, ga_session_id)
WHERE pattern_length > 1
GROUP BY pattern, pattern_length
HAVING 50 * count(*) >= (SELECT count(*) FROM time_on_page WHERE visit_num = 1)
