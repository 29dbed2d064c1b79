-- Per client: dated lines, lines more than five minutes in transit, largest delay in seconds.
SELECT client, count(*) AS dated,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 300000000) AS late,
       CAST(max(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM line_stream WHERE sent_at IS NOT NULL GROUP BY client
