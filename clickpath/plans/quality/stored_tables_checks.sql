SELECT 'session_key_repeated' AS check_name, count(*) AS failures
FROM (SELECT 1 FROM stored_sessions GROUP BY user_id, ga_session_id HAVING count(*) > 1)
UNION ALL
SELECT 'session_key_conflicting', count(*)
FROM (SELECT 1 FROM (SELECT DISTINCT * FROM stored_sessions) GROUP BY user_id, ga_session_id HAVING count(*) > 1)
UNION ALL
SELECT 'user_repeated', count(*) FROM (SELECT 1 FROM stored_users GROUP BY user_id HAVING count(*) > 1)
UNION ALL
SELECT 'user_without_session', count(*) FROM stored_users ANTI JOIN stored_sessions USING (user_id, ga_session_id)
UNION ALL
SELECT 'wrong_duration', count(*) FROM stored_sessions
WHERE session_duration_micros < 0 OR session_duration_micros <> session_end_ts - session_start_ts
UNION ALL
SELECT 'wrong_date', count(*) FROM stored_sessions
WHERE date_ist <> CAST(make_timestamp(session_start_ts) + INTERVAL 330 MINUTE AS DATE)
UNION ALL
SELECT 'value_without_flag', count(*) FROM stored_sessions
WHERE (purchase_value IS NOT NULL AND session_with_purchase = 0)
    OR (add_to_cart_value IS NOT NULL AND session_with_adds_to_cart = 0)
    OR (checkout_value IS NOT NULL AND session_with_checkouts = 0)
