-- One row per token of each corpus line, split at single spaces, with its 0-based position.
SELECT line_id, CAST(pos - 1 AS INTEGER) AS position, tokens[pos] AS word
FROM (SELECT line_id, string_split(value, ' ') AS tokens FROM corpus_lines)
CROSS JOIN LATERAL generate_series(1, len(tokens)) AS g(pos)
