-- The hundred most frequent tokens, ties by ascending code point.
SELECT CAST(row_number() OVER (ORDER BY count DESC, word COLLATE "binary") AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count
      FROM (SELECT unnest(string_split(value, ' ')) AS word FROM corpus_lines) GROUP BY word)
ORDER BY count DESC, word COLLATE "binary"
LIMIT 100
