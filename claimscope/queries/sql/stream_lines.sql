-- Every delivered line of the feed, resends included.
SELECT event_id, received_at, value FROM line_stream
