-- One row per item of every pageview payload, with its snapshot date.
WITH payloads AS (
    SELECT payload_id, extraction_at, body FROM pageview_payloads
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
), items AS (
    SELECT p.payload_id, p.extraction_at, CAST(i.idx AS INTEGER) AS item_index,
           json_extract(p.body, '$.items[' || i.idx || ']') AS item
    FROM payloads p, LATERAL (SELECT unnest(range(CAST(json_array_length(p.body, '$.items') AS BIGINT))) AS idx) i
), decoded AS (
    SELECT payload_id, item_index,
           json_extract_string(item, '$.project') AS project, json_extract_string(item, '$.article') AS article,
           json_extract_string(item, '$.granularity') AS granularity,
           json_extract_string(item, '$.access') AS access, json_extract_string(item, '$.agent') AS agent,
           TRY_CAST(json_extract_string(item, '$.views') AS BIGINT) AS views,
           coalesce(json_extract_string(item, '$.date'), json_extract_string(item, '$.timestamp')) AS date,
           extraction_at, CAST(left(extraction_at, 10) AS DATE) AS snapshot_date
    FROM items
)
SELECT * FROM decoded
