-- uses: visit_rows
SELECT
    user_id, ga_session_id, step.event_ts, step.event, step.page_type, step.page_location,
    step.page_referrer, step.event_counter, page_num,
    opening.date_ist,
    opening.event AS first_event,
    opening.event_ts AS first_event_ts,
    opening.page_referrer AS first_page_ref,
    opening.new_page,
    opening.landing_page,
    closing.event_ts AS last_event_ts,
    closing.next_page AS next_page_location,
    closing.exit_page
FROM (SELECT * EXCLUDE (steps), unnest(steps) AS step FROM visit_rows)
