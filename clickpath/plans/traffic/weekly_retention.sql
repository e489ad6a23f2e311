-- uses: sessions_merge_combined
WITH dated AS (
    SELECT *, CAST(date_trunc('week', date_ist) AS DATE) AS monday, min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM sessions_merge_combined
),
grid AS (
    SELECT
        cohort_week,
        CAST(unnest(range(((SELECT max(monday) FROM dated) - cohort_week) // 7 + 1)) AS INTEGER) AS week_offset,
        cohort_users
    FROM (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY ALL)
)
SELECT
    grid.*,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (session_with_purchase = 1) AS buyers,
    coalesce(sum(purchase_value), 0) AS revenue,
    active_users / cohort_users AS retention
FROM grid
LEFT JOIN dated ON dated.cohort_week = grid.cohort_week AND monday = grid.cohort_week + 7 * week_offset
GROUP BY grid.cohort_week, week_offset, cohort_users
