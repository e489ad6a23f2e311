-- uses: visit_rows
SELECT
    opening.date_ist, user_id, ga_session_id, opening.event, opening.event_counter,
    opening.event_ts AS page_load_ts,
    opening.page_type, opening.page_location, opening.page_referrer,
    page_num AS unique_page_num,
    closing.next_page AS next_page_location,
    closing.event_ts AS last_event_ts,
    opening.new_page, opening.landing_page, closing.exit_page
FROM visit_rows
