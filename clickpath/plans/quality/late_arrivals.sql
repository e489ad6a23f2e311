-- uses: typed_events
SELECT
    shard_date,
    CAST(shard_date - date_ist AS INTEGER) AS days_late,
    count(*) AS events,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (event = 'purchase') AS purchases,
    date_ist < shard_date + 1 - 3 AS is_missed
FROM (SELECT *, delivered.shard_date FROM typed_events)
GROUP BY shard_date, date_ist
