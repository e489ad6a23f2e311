-- uses: new_sessions
SELECT * EXCLUDE (event_counter) FROM new_sessions
