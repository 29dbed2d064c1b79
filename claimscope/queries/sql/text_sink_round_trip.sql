-- One 'word count' line per distinct corpus token.
SELECT word || ' ' || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM corpus_lines)
GROUP BY word
