-- The ten most frequent tokens of each 2-second slice of arrival time.
WITH counts AS (
  SELECT make_timestamp(epoch_us(received_at) // 2000000 * 2000000) AS batch_start, word, count(*) AS count
  FROM (SELECT received_at, unnest(string_split(value, ' ')) AS word FROM line_stream)
  GROUP BY ALL),
ranked AS (SELECT batch_start, CAST(row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word COLLATE "binary") AS INTEGER) AS rank, word, count FROM counts)
SELECT * FROM ranked WHERE rank <= 10
