-- uses: time_on_page, typed_events
SELECT
    page_location,
    count(*) AS visits,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (visit_num = 1) AS entrances,
    count(*) FILTER (next_page_location IS NULL) AS exits,
    exits / visits AS exit_rate,
    avg(time_on_page_micros) / 1e6 AS mean_seconds,
    count(*) FILTER (is_followed) AS visits_before_purchase
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM typed_events AS e
        WHERE e.event = 'purchase' AND e.user_id = v.user_id AND e.ga_session_id = v.ga_session_id
            AND e.event_ts >= v.page_load_ts
    ) AS is_followed
    FROM time_on_page AS v
)
GROUP BY page_location
