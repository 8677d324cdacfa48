-- The absorbed service's plans and their replacements, of every provider.
SELECT price_plan_id: p.id, side: if(lower(p.realm) = 'harbor', 'SOURCE', 'TARGET'), realm: p.realm,
    provider: p.provider, internal_name: p.internalName, plan_market: p.marketId,
    price_plan_type: p.type, payment_period: p.period, price: p.price, plan_currency: p.currency,
    created: p.created, period_frequency: p.numberOfPeriodsBetweenPayments
FROM (SELECT record.pricePlan AS p FROM raw_price_plans)
WHERE p.id IS NOT NULL AND (
    lower(p.realm) = 'harbor'
    OR lower(p.realm) = 'main' AND regexp_matches(p.internalName, 'leghb\.|harbor classic', 'i')
)
