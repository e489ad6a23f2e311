-- uses: timed_visits
SELECT
    user_id, ga_session_id, visit_num, opening.date_ist,
    'page_view' AS event,
    page_load_ts AS event_ts,
    page_type, page_location,
    opening.event AS trigger_event,
    lag(page_location) OVER (PARTITION BY user_id, ga_session_id ORDER BY visit_num) AS prev_page
FROM timed_visits
QUALIFY NOT list_contains(event_names, 'page_view')
