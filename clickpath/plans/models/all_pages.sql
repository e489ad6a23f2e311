-- uses: events_all, clean_urls
SELECT
    e.user_id, e.date_ist, e.ga_session_id, e.event, e.event_ts, e.event_counter, e.page_type,
    here.clean_url AS page_location,
    here.variant_id,
    here.url AS page_location_og,
    origin.clean_url AS page_referrer,
    origin.variant_id AS variant_id_page_referrer,
    origin.url AS page_referrer_og,
    lag(here.clean_url) OVER path AS prev_page,
    lead(here.clean_url) OVER path AS next_page,
    CAST((here.clean_url = prev_page) IS NOT TRUE AS INTEGER) AS new_page,
    CAST(prev_page IS NULL AS INTEGER) AS landing_page,
    CAST(next_page IS NULL AS INTEGER) AS exit_page
FROM events_all AS e
LEFT JOIN clean_urls AS here ON here.url = e.page_location
LEFT JOIN clean_urls AS origin ON origin.url = e.page_referrer
WINDOW path AS (PARTITION BY e.user_id, e.ga_session_id ORDER BY e.event_counter, e.event_ts)
