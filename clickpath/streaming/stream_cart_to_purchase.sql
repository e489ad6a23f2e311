SELECT
    added.user_pseudo_id AS user_id,
    added.event_timestamp AS added_ts,
    min(bought.event_timestamp) AS purchased_ts,
    purchased_ts IS NULL AS abandoned
FROM ga4_events AS added
LEFT JOIN (SELECT * FROM ga4_events WHERE event_name = 'purchase') AS bought
    ON bought.user_pseudo_id = added.user_pseudo_id
    AND bought.event_timestamp - added.event_timestamp BETWEEN 0 AND 3600000000
WHERE added.event_name = 'add_to_cart' AND added.user_pseudo_id IS NOT NULL
GROUP BY added.user_pseudo_id, added.event_timestamp
