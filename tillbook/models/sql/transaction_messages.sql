-- Each transaction's nested record once, as t. Its id, where set, equals the key.
SELECT DISTINCT ON (message_key)
    message_key, region: source_region, headers: kafka_headers, t: struct_update(record.transaction, id := message_key)
FROM raw_transactions
WHERE record.transaction IS NOT NULL
