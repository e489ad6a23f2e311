-- uses: sessions_merge_combined
SELECT
    *,
    CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY purchase_sessions) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM (
    SELECT
        user_id,
        max(date_ist) AS last_purchase_date,
        count(*) AS purchase_sessions,
        CAST(sum(round(coalesce(purchase_value, 0) * 100)) AS BIGINT) AS spend_cents
    FROM sessions_merge_combined
    WHERE session_with_purchase = 1
    GROUP BY ALL
)
