-- Lower-cased tokens split on ASCII white space runs, counted.
SELECT word, count(*) AS "count" FROM (
    SELECT unnest(regexp_split_to_array(lower("value"), '[ \t\n\x0B\f\r]+')) AS word FROM text_lines
) WHERE word <> '' GROUP BY word
