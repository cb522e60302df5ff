-- Each page once, with its kind and the elements that it lists.
WITH parsed AS (
    SELECT DISTINCT run_id, page, status, CASE WHEN json_valid(body) THEN body END AS document
    FROM api_pages
), listed AS (
    SELECT *,
           coalesce(json_type(document, '$.doses_aplicadas_pni'), 'NULL') AS list_type,
           json_extract(document, '$.doses_aplicadas_pni[*]') AS elements
    FROM parsed
)
SELECT run_id, page, elements,
       CASE
           WHEN status <> 200 THEN 'http_error'
           WHEN status IS NULL OR json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'failed'
           WHEN list_type NOT IN ('NULL', 'ARRAY') THEN 'failed'
           WHEN len(elements) = 0 THEN 'empty'
           WHEN len([1 FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements) THEN 'good'
           ELSE 'failed'
       END AS kind
FROM listed
