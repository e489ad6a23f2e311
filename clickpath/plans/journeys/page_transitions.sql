-- uses: time_on_page
SELECT
    from_page, to_page,
    count(*) AS moves,
    count(DISTINCT (user_id, ga_session_id)) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM (
    SELECT user_id, ga_session_id, page_location AS from_page, next_page_location AS to_page FROM time_on_page
    UNION ALL
    SELECT user_id, ga_session_id, NULL, page_location FROM time_on_page WHERE visit_num = 1
)
GROUP BY from_page, to_page
