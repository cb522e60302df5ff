SELECT DISTINCT run_id, page, status, length(body) AS body_chars, sha256(body) AS body_sha256
FROM api_pages
WHERE page BETWEEN 0 AND 99
