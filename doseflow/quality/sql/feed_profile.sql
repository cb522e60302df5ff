-- with field_values
SELECT field,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_values,
       coalesce(sum(n) FILTER (regexp_full_match(value, ' *')), 0)::BIGINT AS blank_values,
       count(value) AS distinct_values,
       max(length(value))::INT AS max_chars,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM field_values
GROUP BY field
