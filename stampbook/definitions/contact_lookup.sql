-- The run day's contacts that have an email or a mobile.
SELECT * FROM contact_rows WHERE snapshot_date = DATE '2024-10-05' AND user_type IS NOT NULL
