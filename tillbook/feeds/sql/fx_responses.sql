-- Every response of the rate service, with the reason if it is of no use.
SELECT *, document: if(json_valid(body), body, NULL),
    base_currency: if(json_type(document, 'base') = 'VARCHAR', document ->> 'base', NULL),
    rate_date: try_cast(regexp_extract(document ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE),
    problem: CASE
        WHEN status_code <> 200 THEN 'REQUEST_FAILED'
        WHEN document IS NULL THEN 'UNREADABLE_BODY'
        WHEN base_currency IS NULL THEN 'NO_BASE'
        WHEN rate_date IS NULL THEN 'NO_VALID_DATE'
        WHEN json_type(document, 'rates') IS DISTINCT FROM 'OBJECT' THEN 'NO_RATES'
    END
FROM fx_payloads
