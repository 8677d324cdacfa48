-- Mapped users per day of registration.
-- uses: users_model
SELECT registered_day: registered_timestamp::DATE, user_count: count(user_id)
FROM (SELECT DISTINCT record.userMapping AS m FROM migration_records)
LEFT JOIN users_model ON user_id = m.userId
WHERE m.ignored = false
GROUP BY ALL
