-- uses: time_on_page, new_sessions
WITH steps AS (
    SELECT * FROM time_on_page
    QUALIFY page_type IS DISTINCT FROM lag(page_type) OVER (PARTITION BY user_id, ga_session_id ORDER BY visit_num)
),
paths AS (
    SELECT user_id, ga_session_id, string_agg(page_type, '>' ORDER BY visit_num) AS path, count(*) AS path_length
    FROM steps
    GROUP BY ALL
)
SELECT
    session_with_purchase AS purchased,
    CAST(row_number() OVER (PARTITION BY purchased ORDER BY count(*) DESC, path) AS INTEGER) AS path_rank,
    path, path_length,
    count(*) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY purchased) AS share
FROM paths
JOIN new_sessions USING (user_id, ga_session_id)
GROUP BY purchased, path, path_length
QUALIFY path_rank <= 25
