-- The rates of the first usable response for each day and base.
-- uses: fx_responses
SELECT rate_date, base_currency, target_currency: member.key,
    exchange_rate: if(member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(member.value AS DOUBLE), NULL),
    source: 'rates-feed'
FROM (
    SELECT DISTINCT ON (rate_date, base_currency) * FROM fx_responses
    WHERE problem IS NULL
    ORDER BY fetched_at, body
), json_each(document, '$.rates') AS member
