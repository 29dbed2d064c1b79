-- Each event once: first arrival, its text and the number of copies delivered.
SELECT event_id, min(received_at) AS received_at, arg_min(value, received_at) AS value, count(*) AS copies
FROM line_stream GROUP BY event_id
