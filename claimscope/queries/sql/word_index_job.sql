-- Occurrences of each word in each file, and how telling they are for the file.
WITH counts AS (
  SELECT word, file_name, count(*) AS count
  FROM (SELECT file_name, unnest(string_split(value, ' ')) AS word FROM corpus_lines)
  GROUP BY word, file_name)
SELECT word, file_name, count, count(*) OVER (PARTITION BY word) AS files,
       count * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts
