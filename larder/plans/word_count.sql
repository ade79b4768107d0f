-- Occurrences of each whitespace-separated word over all brewery lines.
WITH w AS (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM brewery_line)
SELECT word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY word
