-- Monthly items, total and mean views of all-access all-agents series, per project, article and granularity.
WITH payloads AS (
    SELECT payload_id, extraction_at, body FROM pageview_payloads
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.items') = 'ARRAY'
), items AS (
    SELECT p.payload_id, p.extraction_at, CAST(i.idx AS INTEGER) AS item_index,
           json_extract(p.body, '$.items[' || i.idx || ']') AS item
    FROM payloads p, LATERAL (SELECT unnest(range(CAST(json_array_length(p.body, '$.items') AS BIGINT))) AS idx) i
), decoded AS (
    SELECT payload_id, item_index, CAST(extraction_at AS TIMESTAMPTZ) AS ts,
           json_extract_string(item, '$.project') AS project,
           json_extract_string(item, '$.article') AS article,
           json_extract_string(item, '$.access') AS access,
           json_extract_string(item, '$.agent') AS agent,
           json_extract_string(item, '$.granularity') AS granularity,
           TRY_CAST(json_extract_string(item, '$.views') AS BIGINT) AS views,
           CAST(try_strptime(left(coalesce(json_extract_string(item, '$.date'),
                                           json_extract_string(item, '$.timestamp')), 8), '%Y%m%d') AS DATE) AS date
    FROM items
), merged AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY project, article, access, agent, granularity, date
            ORDER BY ts DESC, payload_id DESC, item_index DESC) AS rn
        FROM decoded WHERE date IS NOT NULL
    ) WHERE rn = 1
), monthly AS (
    SELECT project, article, granularity, CAST(date_trunc('month', date) AS DATE) AS month,
           count(views) AS n, CAST(sum(views) AS HUGEINT) AS s
    FROM merged WHERE access = 'all-access' AND agent = 'all-agents'
    GROUP BY project, article, granularity, month
)
SELECT project, article, granularity, month, n AS items, CAST(s AS BIGINT) AS views_total,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0))
                                 * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS views_avg
FROM monthly
