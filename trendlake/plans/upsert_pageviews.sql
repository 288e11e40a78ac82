-- One current row per pageview series and date, the latest payload winning.
WITH payloads AS (
    SELECT payload_id, extraction_at, body FROM pageview_payloads
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.items') = 'ARRAY'
), items AS (
    SELECT p.payload_id, p.extraction_at, CAST(i.idx AS INTEGER) AS item_index,
           json_extract(p.body, '$.items[' || i.idx || ']') AS item
    FROM payloads p, LATERAL (SELECT unnest(range(CAST(json_array_length(p.body, '$.items') AS BIGINT))) AS idx) i
), decoded AS (
    SELECT payload_id, item_index, extraction_at, CAST(extraction_at AS TIMESTAMPTZ) AS ts,
           json_extract_string(item, '$.project') AS project,
           json_extract_string(item, '$.article') AS article,
           json_extract_string(item, '$.access') AS access,
           json_extract_string(item, '$.agent') AS agent,
           json_extract_string(item, '$.granularity') AS granularity,
           TRY_CAST(json_extract_string(item, '$.views') AS BIGINT) AS views,
           CAST(try_strptime(left(coalesce(json_extract_string(item, '$.date'),
                                           json_extract_string(item, '$.timestamp')), 8), '%Y%m%d') AS DATE) AS date
    FROM items
)
SELECT project, article, access, agent, granularity, date, views,
       timezone('UTC', ts) AS extraction_at, payload_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY project, article, access, agent, granularity, date
        ORDER BY ts DESC, payload_id DESC, item_index DESC) AS rn
    FROM decoded WHERE date IS NOT NULL
) WHERE rn = 1
