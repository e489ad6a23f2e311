-- uses: all_pages
SELECT
    page_type, event,
    count(*) FILTER (new_page = 1) AS new_page_events,
    count(*) FILTER (new_page = 0) AS repeat_events,
    count(*) FILTER (landing_page = 1) AS landing_events
FROM all_pages
GROUP BY ALL
