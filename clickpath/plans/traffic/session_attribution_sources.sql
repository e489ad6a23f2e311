-- uses: new_sessions, event_attributions, channel_types
SELECT s.user_id, s.ga_session_id, a.basis, a.source, a.medium, a.campaign, t.session_type
FROM new_sessions AS s
JOIN event_attributions AS a
    ON a.user_id = s.user_id AND a.event_ts = s.session_start_ts AND a.event_counter = s.event_counter
JOIN channel_types AS t ON t.source IS NOT DISTINCT FROM a.source AND t.medium IS NOT DISTINCT FROM a.medium
