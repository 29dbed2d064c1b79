-- Number of distinct tokens of the corpus.
SELECT count(DISTINCT word) AS distinct_words
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM corpus_lines)
