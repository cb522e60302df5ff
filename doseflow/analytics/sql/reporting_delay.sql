-- with typed_feed
-- with keep_first
SELECT codigo_sistema_origem AS sistema,
       count(*) AS doses,
       avg((delay > 7)::INT) AS late_share,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100]::INT AS median_days,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100]::INT AS p95_days,
       max(delay)::INT AS max_days
FROM typed_feed SEMI JOIN keep_first USING (ord)
WHERE delay IS NOT NULL
GROUP BY 1
