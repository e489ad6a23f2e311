-- uses: typed_events
WITH searches AS (
    SELECT
        trim(regexp_replace(lower(list_max([t.text FOR t IN delivered.texts IF t.key = 'search_term'])),
            '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS term,
        user_id, ga_session_id,
        count(*) AS searches,
        min(event_ts) AS first_ts
    FROM typed_events
    WHERE event IN ('search', 'view_search_results')
    GROUP BY ALL
),
outcomes AS (
    SELECT
        user_id, ga_session_id,
        max(event_ts) FILTER (event = 'add_to_cart') AS added_ts,
        max(event_ts) FILTER (event = 'purchase') AS purchased_ts
    FROM typed_events
    GROUP BY ALL
)
SELECT
    term,
    CAST(sum(searches) AS BIGINT) AS search_events,
    count(*) AS sessions,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (added_ts > first_ts) AS cart_sessions,
    count(*) FILTER (purchased_ts > first_ts) AS purchase_sessions
FROM searches
JOIN outcomes USING (user_id, ga_session_id)
WHERE term <> ''
GROUP BY ALL
