-- The web plans on both sides of the absorption.
-- uses: absorption_plans
SELECT * EXCLUDE (period_frequency) FROM absorption_plans WHERE upper(provider) = 'WEB'
