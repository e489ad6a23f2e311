-- uses: transactions, sessions_merge_combined
WITH touches AS (
    SELECT
        transaction_id, coalesce(revenue, 0) AS amount, ep_source, ep_medium,
        row_number() OVER (PARTITION BY transaction_id ORDER BY session_start_ts, s.ga_session_id) AS place,
        pow(0.5, (purchase_ts - session_start_ts) / 604800000000) AS weight
    FROM transactions AS t
    JOIN sessions_merge_combined AS s
        ON s.user_id = t.user_id AND purchase_ts - session_start_ts BETWEEN 0 AND 2592000000000
),
shares AS (
    SELECT
        amount, ep_source, ep_medium,
        [
            CAST(place = 1 AS DOUBLE),
            CAST(place = count(*) OVER journey AS DOUBLE),
            CAST(place = coalesce(
                max(place) FILTER (ep_source NOT IN ('', '(direct)')) OVER journey, count(*) OVER journey
            ) AS DOUBLE),
            1 / count(*) OVER journey,
            weight / sum(weight) OVER journey
        ] AS credits
    FROM touches
    WINDOW journey AS (PARTITION BY transaction_id)
)
SELECT model, ep_source, ep_medium, sum(credit) AS orders, sum(credit * amount) AS revenue
FROM (
    SELECT *, unnest(['first', 'last', 'last_non_direct', 'linear', 'time_decay']) AS model, unnest(credits) AS credit
    FROM shares
)
WHERE credit > 0
GROUP BY ALL
