-- Visits in time order, with the names of their events.
-- uses: all_pages
WITH marked AS (
    SELECT step, page_location IS DISTINCT FROM lag(page_location) OVER path AS opens
    FROM all_pages AS step
    WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL AND page_location IS NOT NULL
    WINDOW path AS (PARTITION BY user_id, ga_session_id ORDER BY event_ts, event_counter)
),
counted AS (
    SELECT step, count(*) FILTER (opens) OVER path AS visit_num
    FROM marked
    WINDOW path AS (PARTITION BY step.user_id, step.ga_session_id ORDER BY step.event_ts, step.event_counter)
),
grouped AS (
    SELECT
        step.user_id, step.ga_session_id, visit_num,
        first(step ORDER BY step.event_ts, step.event_counter) AS opening,
        max(step.event_ts) AS last_event_ts,
        list(step.event) AS event_names
    FROM counted
    GROUP BY ALL
)
SELECT
    user_id, ga_session_id, visit_num,
    opening.page_location, opening.page_type, opening.variant_id, opening.page_referrer,
    opening.event_ts AS page_load_ts,
    last_event_ts,
    len(event_names) AS events,
    lead(opening.page_location) OVER visits AS next_page_location,
    coalesce(lead(opening.event_ts) OVER visits, last_event_ts) - opening.event_ts AS time_on_page_micros,
    opening,
    event_names
FROM grouped
WINDOW visits AS (PARTITION BY user_id, ga_session_id ORDER BY visit_num)
