-- The ledger lines on each audit list.
-- uses: detail_lines
WITH listed AS (SELECT DISTINCT * FROM lookup_keys)
SELECT list_name, line.* FROM detail_lines AS line
JOIN listed ON list_name = 'audit_references' AND key_value = provider_reference
UNION ALL
SELECT list_name, line.* FROM detail_lines AS line
JOIN listed ON list_name = 'audit_users' AND key_value = user_id
