-- The import states of accounts' billing data.
SELECT legacy_id: record.importState.legacyEntityId, outcome: record.importState.status
FROM migration_records
WHERE record.importState.entityType = 'ENTITY_TYPE_COMMERCE'
