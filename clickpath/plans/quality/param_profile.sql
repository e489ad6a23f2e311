WITH listed AS (
    SELECT row_id, event_name, shard_date, unnest(event_params) AS entry
    FROM (SELECT *, row_number() OVER () AS row_id FROM ga4_events)
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY row_id, entry.key) AS in_event FROM listed WHERE entry IS NOT NULL
)
SELECT
    event_name,
    entry.key AS param_key,
    count(*) AS entries,
    count(DISTINCT row_id) AS events,
    count(DISTINCT row_id) FILTER (in_event > 1) AS events_repeating,
    count(entry.value.string_value) AS string_values,
    count(entry.value.int_value) AS int_values,
    count(entry.value.float_value) AS float_values,
    count(entry.value.double_value) AS double_values,
    count(*) FILTER (
        entry.value.string_value IS NULL
        AND coalesce(entry.value.int_value, entry.value.float_value, entry.value.double_value) IS NULL
    ) AS empty_values,
    min(shard_date) AS first_shard_date,
    max(shard_date) AS last_shard_date
FROM counted
GROUP BY ALL
