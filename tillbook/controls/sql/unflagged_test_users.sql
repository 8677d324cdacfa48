-- Listed testers whose flag was never set.
-- uses: test_users
SELECT * FROM test_users
WHERE test_user IS NULL AND email IN (SELECT key_value FROM lookup_keys WHERE list_name = 'test_emails')
