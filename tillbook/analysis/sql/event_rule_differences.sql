-- Counts of events that the two rule sets value differently.
-- uses: payment_events, legacy_valued_events
SELECT region, event_type, event_count: count(*), billed_diff_count: count(*) FILTER (billed),
    tax_diff_count: count(*) FILTER (tax), currency_diff_count: count(*) FILTER (currency),
    tax_country_diff_count: count(*) FILTER (country),
    any_diff_count: count(*) FILTER (billed OR tax OR currency OR country)
FROM (
    SELECT today.region, today.event_type,
        billed: today.billed_minor IS DISTINCT FROM older.billed_minor,
        tax: today.tax_minor IS DISTINCT FROM older.tax_minor,
        currency: today.currency_code IS DISTINCT FROM older.currency_code,
        country: today.tax_country IS DISTINCT FROM older.tax_country
    FROM payment_events AS today
    JOIN legacy_valued_events AS older USING (transaction_id, transition_index)
)
GROUP BY ALL
