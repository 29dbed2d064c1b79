-- Occurrences of each token over all corpus lines.
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM corpus_lines)
GROUP BY word
