-- Neighbouring words that come together more often than chance would have it.
WITH w AS (SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS words FROM corpus_lines),
pairs AS (SELECT words[i] AS first_word, words[i + 1] AS second_word
          FROM (SELECT words, unnest(range(1, len(words))) AS i FROM w)),
counts AS (SELECT first_word, second_word, count(*) AS count FROM pairs GROUP BY ALL),
summed AS (SELECT *, CAST(sum(count) OVER () AS HUGEINT) * count AS together,
                  CAST(sum(count) OVER (PARTITION BY first_word) AS HUGEINT)
                  * CAST(sum(count) OVER (PARTITION BY second_word) AS HUGEINT) AS by_chance FROM counts)
SELECT first_word, second_word, count, count * ln(CAST(together AS DOUBLE) / CAST(by_chance AS DOUBLE)) AS strength
FROM summed WHERE together > by_chance
