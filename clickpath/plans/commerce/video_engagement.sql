-- uses: typed_events
WITH viewed AS (
    SELECT
        user_id, ga_session_id,
        list_max([t.text FOR t IN delivered.texts IF t.key = 'video_title']) AS video_title,
        bool_or(event = 'video_complete') AS completed,
        max(list_max([p.value.int_value FOR p IN delivered.event_params IF p.key = 'video_percent'])) AS furthest
    FROM typed_events
    WHERE event IN ('video_start', 'video_progress', 'video_complete') AND user_id IS NOT NULL AND ga_session_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    video_title,
    count(*) AS viewings,
    count(*) FILTER (completed OR furthest >= 50) AS half_viewings,
    count(*) FILTER (completed) AS completions,
    avg(if(completed, 100, coalesce(furthest, 0))) AS mean_progress
FROM viewed
GROUP BY ALL
