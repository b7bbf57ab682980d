-- Total and distinct words over all lines.
SELECT coalesce(sum("count"), 0)::BIGINT AS total_words, count(*) AS distinct_words FROM ({word_count_job})
