-- Every data line of the reports, as a map from cleaned column name to text.
-- uses: report_lines
SELECT file_name, cells: map_from_entries(list_transform(head.fields,
    lambda name, i: (regexp_replace(name, '\W', '_', 'g'), nullif(body.fields[i], ''))
))
FROM report_lines AS body JOIN report_lines AS head USING (file_name)
WHERE head.number = 1 AND body.number > 1 AND regexp_matches(file_name, '^(sales|earnings)_')
