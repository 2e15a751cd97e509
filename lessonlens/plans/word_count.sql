-- Tokens of every non-null message split at single spaces, with their occurrences.
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(message, ' ')) AS word FROM app_log WHERE message IS NOT NULL)
GROUP BY word
