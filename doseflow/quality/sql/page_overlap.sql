-- with page_elements
WITH seen AS (SELECT run_id, page, element ->> 'codigo_documento' AS id FROM page_elements),
placed AS (
    SELECT *,
           count(*) OVER (PARTITION BY id, run_id ORDER BY page::BIGINT
                          RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) > 0 AS on_previous,
           rank() OVER (PARTITION BY id, run_id ORDER BY page) = 1 AS first_in_run,
           rank() OVER (PARTITION BY id ORDER BY run_id, page) = 1 AS first_overall
    FROM seen
)
SELECT run_id, page,
       count(*) AS records,
       count(DISTINCT id) AS documents,
       count(DISTINCT id) FILTER (on_previous) AS shared_with_previous,
       count(DISTINCT id) FILTER (first_in_run) AS new_in_run,
       count(DISTINCT id) FILTER (first_overall) AS new_overall
FROM placed
GROUP BY ALL
