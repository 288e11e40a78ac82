-- One row per distinct news link with its first sighting and counts.
WITH news_bodies AS (
    SELECT payload_id, query, page, extraction_at, body FROM news_payloads
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
), news_elements AS (
    SELECT b.payload_id, b.query, b.page, b.extraction_at, CAST(e.idx + 1 AS INTEGER) AS position,
           json_extract(b.body, '$[' || e.idx || ']') AS el
    FROM news_bodies b, LATERAL (SELECT unnest(range(CAST(json_array_length(b.body) AS BIGINT))) AS idx) e
), news AS (
    SELECT payload_id, position, query, page,
           json_extract_string(el, '$.title') AS title, json_extract_string(el, '$.date') AS date,
           json_extract_string(el, '$.media') AS media, json_extract_string(el, '$.link') AS link,
           json_extract_string(el, '$.desc') AS "desc", extraction_at
    FROM news_elements
    WHERE json_extract_string(el, '$.title') IS NOT NULL AND json_extract_string(el, '$.title') <> ''
), ranked AS (
    SELECT *, CAST(extraction_at AS TIMESTAMPTZ) AS ts,
           row_number() OVER (PARTITION BY link ORDER BY CAST(extraction_at AS TIMESTAMPTZ), payload_id, position) AS rn,
           count(*) OVER (PARTITION BY link) AS times_seen
    FROM news WHERE link IS NOT NULL
), queries AS (
    SELECT link, count(DISTINCT query) AS queries FROM news WHERE link IS NOT NULL GROUP BY link
)
SELECT r.link, timezone('UTC', r.ts) AS first_seen, r.title, r.media, r.times_seen, q.queries
FROM ranked r JOIN queries q USING (link) WHERE r.rn = 1
