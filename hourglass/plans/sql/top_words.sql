-- The twenty most frequent words, ties by word.
SELECT word, "count" FROM ({word_count_job}) ORDER BY "count" DESC, word LIMIT 20
