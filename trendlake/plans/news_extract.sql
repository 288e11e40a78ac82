-- Titled records of the latest run of the query 'electric car', numbered gap-free.
WITH news_bodies AS (
    SELECT payload_id, query, page, extraction_at, body FROM news_payloads
    WHERE query = 'electric car' AND left(extraction_at, 10) = (SELECT max(left(extraction_at, 10)) FROM news_payloads WHERE query = 'electric car')
      AND     body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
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
)
SELECT printf('SCRAP-%03d', row_number() OVER (ORDER BY CAST(extraction_at AS TIMESTAMPTZ), page, payload_id, position)) AS scrapID,
       title, date, media, link, "desc"
FROM news
