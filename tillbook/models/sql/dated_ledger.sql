-- Today's ledger lines with the UTC days of their times.
-- uses: ledger_lines
SELECT *, created_day: created::DATE, occurred_day: occurred::DATE,
    invoice_start_day: invoice_start::DATE, invoice_end_day: invoice_end::DATE
FROM ledger_lines
WHERE rules = 'current'
