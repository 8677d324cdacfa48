-- Live direct subscriptions.
-- uses: direct_subscribers
SELECT * FROM direct_subscribers WHERE status IN ('ACTIVE', 'CANCELED')
