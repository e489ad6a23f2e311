-- uses: typed_events
WITH active AS (SELECT DISTINCT user_id, date_ist AS active_on FROM typed_events WHERE user_id IS NOT NULL),
calendar AS (
    SELECT CAST(unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY)) AS DATE) AS date_ist FROM active
)
SELECT
    date_ist,
    count(DISTINCT user_id) FILTER (date_ist = active_on) AS users_1d,
    count(DISTINCT user_id) FILTER (date_ist - active_on < 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    users_1d / nullif(users_28d, 0) AS stickiness
FROM calendar
LEFT JOIN active ON date_ist - active_on BETWEEN 0 AND 27
GROUP BY date_ist
