-- The responses that load nothing.
-- uses: fx_responses
SELECT fetched_at, status_code, problem, body FROM fx_responses WHERE problem IS NOT NULL
