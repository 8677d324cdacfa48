-- One row per user.
SELECT DISTINCT
    user_id: u.userId, region: source_region, tenant, email: u.email, anonymous: u.anonymous,
    test_user: u.testUser, registered_timestamp: u.registeredTimestamp,
    last_login_timestamp: u.lastLoginTimestamp
FROM (SELECT *, record.user AS u FROM raw_users)
WHERE u.userId IS NOT NULL
