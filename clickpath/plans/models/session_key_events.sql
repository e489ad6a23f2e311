-- uses: new_sessions
SELECT user_id, ga_session_id, session_end_ts, COLUMNS('^session_with_|_value$') FROM new_sessions
