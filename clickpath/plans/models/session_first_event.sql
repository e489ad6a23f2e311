-- uses: new_sessions, events_all
SELECT
    s.user_id, s.ga_session_id, session_start_ts, s.event, landing_page, e.page_referrer,
    device_category, device_web_info_browser, country, city, region,
    traffic_source, traffic_medium, traffic_name, ep_source, ep_medium, ep_campaign, ep_campaign_id
FROM new_sessions AS s
JOIN events_all AS e
    ON e.user_id = s.user_id AND e.event_ts = s.session_start_ts AND e.event_counter = s.event_counter
