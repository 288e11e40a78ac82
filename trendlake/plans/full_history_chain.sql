-- Full-history interest fetches chain-linked by overlap ratios onto the newest fetch's scale.
WITH full_rows AS (
    SELECT keyword, geo, extraction_at, CAST(date AS DATE) AS date, max(interest) AS interest
    FROM interest_records WHERE starts_with(timeframe, '2015-01-01 ')
    GROUP BY keyword, geo, extraction_at, CAST(date AS DATE)
), fetches AS (
    SELECT keyword, geo, extraction_at, CAST(extraction_at AS TIMESTAMPTZ) AS ts,
           lead(extraction_at) OVER (PARTITION BY keyword, geo ORDER BY CAST(extraction_at AS TIMESTAMPTZ), extraction_at) AS next_stamp
    FROM (SELECT DISTINCT keyword, geo, extraction_at FROM full_rows)
), overlap AS (
    SELECT f.keyword, f.geo, f.extraction_at, sum(o.interest) AS old_sum, sum(n.interest) AS new_sum
    FROM fetches f
    JOIN full_rows o ON o.keyword = f.keyword AND o.geo = f.geo AND o.extraction_at = f.extraction_at
    JOIN full_rows n ON n.keyword = f.keyword AND n.geo = f.geo AND n.extraction_at = f.next_stamp AND n.date = o.date
    WHERE o.interest IS NOT NULL AND n.interest IS NOT NULL
    GROUP BY f.keyword, f.geo, f.extraction_at
), links AS (
    SELECT f.*, CASE WHEN o.old_sum > 0 THEN CAST(o.new_sum AS DOUBLE) / o.old_sum END AS ratio
    FROM fetches f LEFT JOIN overlap o USING (keyword, geo, extraction_at)
), scales AS (
    SELECT keyword, geo, extraction_at, ts,
           sum(CASE WHEN next_stamp IS NULL OR ratio > 0 THEN 0 ELSE 1 END) OVER w AS broken,
           exp(sum(CASE WHEN next_stamp IS NULL THEN 0.0 WHEN ratio > 0 THEN ln(ratio) END) OVER w) AS scale
    FROM links
    WINDOW w AS (PARTITION BY keyword, geo ORDER BY ts DESC, extraction_at DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), scaled AS (
    SELECT r.keyword, r.geo, r.date, r.interest * s.scale AS v, s.ts, s.scale, r.extraction_at
    FROM full_rows r JOIN scales s USING (keyword, geo, extraction_at)
    WHERE r.interest IS NOT NULL AND s.broken = 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY keyword, geo, date ORDER BY ts DESC, extraction_at DESC) AS rn,
           count(*) OVER (PARTITION BY keyword, geo, date) AS fetches
    FROM scaled
)
SELECT keyword, geo, date, round(v, 4) AS interest, timezone('UTC', ts) AS source_extraction_at,
       scale AS scale_factor, CAST(fetches AS INTEGER) AS fetches
FROM ranked WHERE rn = 1
