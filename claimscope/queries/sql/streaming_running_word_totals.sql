-- Token totals over every delivered line.
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM line_stream)
GROUP BY word
