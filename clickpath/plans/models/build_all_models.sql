-- uses: events_all, all_pages, events_mapped, unique_pages, session_details, user_details
WITH stored AS (
    SELECT 'events_all' AS model, user_id, ga_session_id FROM events_all
    UNION ALL SELECT 'all_pages', user_id, ga_session_id FROM all_pages
    UNION ALL SELECT 'events_mapped', user_id, ga_session_id FROM events_mapped
    UNION ALL SELECT 'unique_pages', user_id, ga_session_id FROM unique_pages
    UNION ALL SELECT 'session_details', user_id, ga_session_id FROM session_details
    UNION ALL SELECT 'user_details', user_id, ga_session_id FROM user_details
),
models (model) AS (
    VALUES ('events_all'), ('all_pages'), ('events_mapped'), ('unique_pages'), ('session_details'), ('user_details')
)
SELECT
    models.model,
    count(stored.model) AS row_count,
    count(DISTINCT user_id) AS users,
    count(DISTINCT (user_id, ga_session_id)) FILTER (user_id IS NOT NULL AND ga_session_id IS NOT NULL) AS sessions
FROM models
LEFT JOIN stored ON stored.model = models.model
GROUP BY models.model
