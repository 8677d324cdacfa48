-- One typed, signed event per transition.
-- uses: valued_steps
SELECT * EXCLUDE (message_key) FROM valued_steps
