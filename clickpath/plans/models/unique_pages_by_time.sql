-- uses: all_pages
WITH openings AS (
    SELECT *, lag(event_ts) OVER path AS before_ts, max(event_ts) OVER (PARTITION BY user_id, ga_session_id) AS end_ts
    FROM all_pages
    WINDOW path AS (PARTITION BY user_id, ga_session_id ORDER BY event_ts, event_counter)
    QUALIFY (page_location = lag(page_location) OVER path) IS NOT TRUE
)
SELECT
    date_ist, user_id, ga_session_id, event, event_counter,
    event_ts AS page_load_ts,
    page_type, page_location, page_referrer,
    row_number() OVER visits AS unique_page_num,
    lead(page_location) OVER visits AS next_page_location,
    coalesce(lead(before_ts) OVER visits, end_ts) AS last_event_ts,
    1 AS new_page,
    CAST(before_ts IS NULL AS INTEGER) AS landing_page,
    CAST(lead(event_ts) OVER visits IS NULL AS INTEGER) AS exit_page
FROM openings
WINDOW visits AS (PARTITION BY user_id, ga_session_id ORDER BY event_ts, event_counter)
