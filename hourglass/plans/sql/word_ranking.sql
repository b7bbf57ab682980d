-- Every word with its rank by (count desc, word asc).
SELECT row_number() OVER (ORDER BY "count" DESC, word) AS "rank", word, "count" FROM ({word_count_job})
