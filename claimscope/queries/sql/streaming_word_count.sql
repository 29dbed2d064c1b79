-- Token counts per 2-second slice of arrival time.
SELECT make_timestamp(epoch_us(received_at) // 2000000 * 2000000) AS batch_start, word, count(*) AS count
FROM (SELECT received_at, unnest(string_split(value, ' ')) AS word FROM line_stream)
GROUP BY ALL
