-- Users with the test flag or the testers' e-mail marker.
-- uses: users_model
SELECT * EXCLUDE (tenant) FROM users_model WHERE test_user OR email ILIKE '%qa7probe%'
