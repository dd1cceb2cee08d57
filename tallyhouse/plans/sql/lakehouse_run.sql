-- After ingestion at 2026-05-01T00:00:00+00:00
SELECT * FROM table_totals
