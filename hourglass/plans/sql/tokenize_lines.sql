-- One row per token: line id, 0-based position among the line's tokens, lower-cased word.
SELECT line_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position, unnest(arr) AS word
FROM (SELECT line_id, list_filter(regexp_split_to_array(lower("value"), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS arr
      FROM text_lines)
