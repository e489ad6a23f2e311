-- uses: new_sessions
SELECT ep_source, ep_medium, session_type, count(*) AS sessions FROM new_sessions GROUP BY ALL
