-- Long-run price pairs decoded from every payload that carries a data array.
WITH valid AS (
    SELECT payload_id, series, extraction_at, body, CAST(extraction_at AS TIMESTAMPTZ) AS ts FROM price_pair_payloads
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), pairs AS (
    SELECT v.payload_id, v.series, v.extraction_at, CAST(e.idx AS INTEGER) AS position,
           json_extract(v.body, '$.data[' || e.idx || ']') AS pair
    FROM valid v, LATERAL (SELECT unnest(range(CAST(json_array_length(v.body, '$.data') AS BIGINT))) AS idx) e
), decoded AS (
    SELECT payload_id, series, extraction_at, position,
           epoch_ms(CAST(CAST(json_extract(pair, '$[0]') AS DOUBLE) AS BIGINT)) AS date,
           CAST(json_extract(pair, '$[1]') AS DOUBLE) AS price_usd
    FROM pairs
)
SELECT payload_id, series, extraction_at, position, date, price_usd FROM decoded
