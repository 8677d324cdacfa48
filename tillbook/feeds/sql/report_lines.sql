-- Every non-empty line of the finished reports, as a list of fields. Line 1 is the header.
SELECT file_name, landed_at, number,
    fields: [
        if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ]
FROM (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT file_name, landed_at, string_split_regex(csv_text, '\r?\n') AS lines FROM store_report_files)
)
WHERE line <> '' AND file_name GLOB '*.csv'
