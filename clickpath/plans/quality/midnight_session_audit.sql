-- uses: all_pages
WITH compared AS (
    SELECT
        *,
        lag(page_location) OVER (PARTITION BY user_id, ga_session_id ORDER BY event_ts, event_counter) AS by_time,
        lag(page_location) OVER (PARTITION BY user_id, ga_session_id, date_ist ORDER BY event_ts, event_counter) AS by_day
    FROM all_pages
    WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL
)
SELECT
    user_id, ga_session_id,
    min(date_ist) AS first_date,
    max(date_ist) AS last_date,
    count(*) AS events,
    count(*) FILTER (new_page = 1) AS visits_by_counter,
    count(*) FILTER ((page_location = by_time) IS NOT TRUE) AS visits_by_time,
    count(*) FILTER ((page_location = by_day) IS NOT TRUE) AS visits_by_day
FROM compared
GROUP BY user_id, ga_session_id
HAVING first_date < last_date
