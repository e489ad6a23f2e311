-- Each visit of the page path with the list of its rows, in order.
-- uses: all_pages
WITH counted AS (
    SELECT step, count(*) FILTER (new_page = 1) OVER path AS page_num
    FROM all_pages AS step
    WINDOW path AS (PARTITION BY user_id, ga_session_id ORDER BY event_counter, event_ts)
)
SELECT
    step.user_id,
    step.ga_session_id,
    page_num,
    list(step ORDER BY step.event_counter, step.event_ts) AS steps,
    steps[1] AS opening,
    steps[-1] AS closing
FROM counted
GROUP BY step.user_id, step.ga_session_id, page_num
