WITH RECURSIVE links AS (
    SELECT DISTINCT user_pseudo_id, nullif(login_id, '') AS account FROM ga4_events WHERE user_pseudo_id IS NOT NULL
),
connected AS (
    SELECT user_pseudo_id, user_pseudo_id AS other FROM links
    UNION
    SELECT connected.user_pseudo_id, onward.user_pseudo_id
    FROM connected
    JOIN links AS here ON here.user_pseudo_id = connected.other
    JOIN links AS onward ON onward.account = here.account
)
SELECT
    connected.user_pseudo_id,
    min(other) AS cluster_id,
    count(DISTINCT other) AS cookies,
    count(DISTINCT account) AS accounts
FROM connected
JOIN links ON links.user_pseudo_id = other
GROUP BY ALL
