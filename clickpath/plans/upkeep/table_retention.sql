-- uses: typed_events
SELECT
    date_ist,
    count(*) AS rows_before,
    count(*) FILTER (date_ist >= DATE '2025-03-31' - 21) AS rows_after,
    count(DISTINCT user_id) FILTER (date_ist >= DATE '2025-03-31' - 21) AS users_after,
    rows_after AS rows_in_files
FROM typed_events
GROUP BY date_ist
