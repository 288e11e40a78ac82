-- Rows written to each of the three weekly CSV extracts.
SELECT * FROM (VALUES
    ('ev_trends', (SELECT count(*) FROM (SELECT date, interest AS "electric car" FROM (
WITH full_rows AS (
    SELECT * FROM interest_records WHERE starts_with(timeframe, '2015-01-01 ')
), fetches AS (
    SELECT DISTINCT keyword, geo, extraction_at, CAST(extraction_at AS TIMESTAMPTZ) AS ts FROM full_rows
), latest AS (
    SELECT keyword, geo, arg_max(extraction_at, (ts, extraction_at)) AS extraction_at
    FROM fetches GROUP BY keyword, geo
)
SELECT r.keyword, r.geo, CAST(r.date AS DATE) AS date, max(r.interest) AS interest,
       bool_or(r."isPartial") AS is_partial,
       timezone('UTC', max(CAST(r.extraction_at AS TIMESTAMPTZ))) AS extraction_at
FROM full_rows r
JOIN latest l ON r.keyword = l.keyword AND r.geo = l.geo AND r.extraction_at = l.extraction_at
GROUP BY r.keyword, r.geo, CAST(r.date AS DATE)
)
WHERE keyword = 'electric car' AND geo = '' AND date >= DATE '2015-01-01'
ORDER BY date))),
    ('oil_price_20year', (SELECT count(*) FROM (WITH valid AS (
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
SELECT c.date, c.price_usd FROM chosen c JOIN last_year l USING (payload_id) WHERE year(c.date) > l.y - 20 ORDER BY c.date))),
    ('ev_news', (SELECT count(*) FROM (WITH news_bodies AS (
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
FROM news)))
) AS t(extract, row_count)
