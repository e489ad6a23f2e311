WITH deliveries AS (
    SELECT
        user_pseudo_id, event_timestamp, event_name,
        list_max([p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id']) AS ga_session_id,
        list_max([p.value.string_value FOR p IN event_params IF p.key = 'page_location']) AS page_location,
        side,
        shard_date AS shard
    FROM (SELECT *, 'daily' AS side FROM ga4_events UNION ALL SELECT *, 'intraday' FROM ga4_intraday)
)
SELECT
    * EXCLUDE (side, shard),
    min(side) AS origin,
    first(shard ORDER BY side, shard) AS shard_date,
    count(*) FILTER (side = 'daily') AS daily_rows,
    count(*) FILTER (side = 'intraday') AS intraday_rows
FROM deliveries
GROUP BY ALL
