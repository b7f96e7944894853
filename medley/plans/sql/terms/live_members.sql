-- Served rows that have not expired at the time of the run.
SELECT * FROM served_members
WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2025-03-31 00:00:00+00'
