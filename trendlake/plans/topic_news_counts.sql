-- Monthly titled news records and distinct links for each topic's keywords.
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
), kws AS (
    SELECT DISTINCT topic_id, unnest(list_distinct(keywords)) AS query FROM topics
)
SELECT k.topic_id, CAST(date_trunc('month', CAST(left(n.extraction_at, 10) AS DATE)) AS DATE) AS month,
       count(*) AS records, count(DISTINCT n.link) AS distinct_links
FROM kws k JOIN news n ON n.query = k.query
GROUP BY k.topic_id, month
