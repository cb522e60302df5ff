WITH arrivals AS (
    SELECT codigo_cnes_estabelecimento AS estabelecimento, received_at,
           epoch_us(received_at) - lag(epoch_us(received_at))
               OVER (PARTITION BY estabelecimento ORDER BY received_at) AS waited
    FROM dose_feed
    WHERE estabelecimento IS NOT NULL AND received_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (waited > 30 * 60 * 1000000)
                  OVER (PARTITION BY estabelecimento ORDER BY received_at) AS session_no
    FROM arrivals
)
SELECT estabelecimento,
       make_timestamp(epoch_us(min(received_at))) AS first_at,
       make_timestamp(epoch_us(max(received_at))) AS last_at,
       count(*) AS records
FROM numbered
GROUP BY estabelecimento, session_no
