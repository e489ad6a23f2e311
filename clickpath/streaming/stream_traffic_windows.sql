-- reads: ga4_intraday
-- uses: typed_events
SELECT
    (event_ts // 600000000 - back) * 600000000 AS window_start_ts,
    count(*) AS events,
    count(*) FILTER (event = 'page_view') AS page_views,
    count(*) FILTER (event = 'purchase') AS purchases,
    count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM typed_events)
GROUP BY ALL
