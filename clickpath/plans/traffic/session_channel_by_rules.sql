-- uses: new_sessions
SELECT user_id, ga_session_id, rule_id, coalesce(channel, 'organic') AS channel
FROM new_sessions
LEFT JOIN channel_rules
    ON (source_text IS NULL
        OR if(whole_value, lower(ep_source) = lower(source_text), contains(lower(ep_source), lower(source_text))))
    AND (medium_text IS NULL
        OR if(whole_value, lower(ep_medium) = lower(medium_text), contains(lower(ep_medium), lower(medium_text))))
QUALIFY row_number() OVER (PARTITION BY user_id, ga_session_id ORDER BY priority, rule_id) = 1
