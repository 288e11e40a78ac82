-- Worldwide interest in 'electric car' from its latest full fetch, 2015 to 2025.
SELECT date, interest AS "electric car" FROM (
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
ORDER BY date
