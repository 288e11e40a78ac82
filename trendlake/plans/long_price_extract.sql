-- The last twenty calendar years of the series 'crude_spot_monthly', sorted by date.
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
), latest AS (
    SELECT series, arg_max(payload_id, (ts, payload_id)) AS payload_id FROM valid
    WHERE series = 'crude_spot_monthly' GROUP BY series
), chosen AS (
    SELECT d.* FROM decoded d JOIN latest l USING (series, payload_id)
), last_year AS (
    SELECT payload_id, max(year(date)) AS y FROM chosen GROUP BY payload_id
)
SELECT c.date, c.price_usd FROM chosen c JOIN last_year l USING (payload_id) WHERE year(c.date) > l.y - 20 ORDER BY c.date
