-- Header fields with their cleaned names, and when each was in use.
-- uses: report_lines
WITH header_fields AS (
    SELECT file_name, landed_at, raw_name: unnest(fields),
        column_position: generate_subscripts(fields, 1)::INT
    FROM report_lines WHERE number = 1
), cleaned AS (
    SELECT *, plain: regexp_replace(raw_name, '\W', '_', 'g'),
        nth: row_number() OVER (PARTITION BY file_name, lower(plain) ORDER BY column_position)
    FROM header_fields
)
SELECT report_kind: split_part(file_name, '_', 1), column_position, raw_name,
    clean_name: if(nth = 1, plain, plain || '_' || nth), file_count: count(*),
    first_landed: min(landed_at), last_landed: max(landed_at)
FROM cleaned
GROUP BY ALL
