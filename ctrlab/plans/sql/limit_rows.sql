-- First 1,000 rows by request id and receipt time (only the key columns are fixed on ties).
SELECT * FROM bid_requests ORDER BY request_id, received_at LIMIT 1000
