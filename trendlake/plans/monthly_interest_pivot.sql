-- Per geo and month: mean interest over all keywords and per tracked keyword, from each series' latest full fetch.
WITH full_rows AS (
    SELECT * FROM interest_records WHERE starts_with(timeframe, '2015-01-01 ')
), fetches AS (
    SELECT DISTINCT keyword, geo, extraction_at, CAST(extraction_at AS TIMESTAMPTZ) AS ts FROM full_rows
), latest AS (
    SELECT keyword, geo, arg_max(extraction_at, (ts, extraction_at)) AS extraction_at
    FROM fetches GROUP BY keyword, geo
), series AS (
    SELECT r.keyword, r.geo, CAST(r.date AS DATE) AS date, max(r.interest) AS interest
    FROM full_rows r
    JOIN latest l ON r.keyword = l.keyword AND r.geo = l.geo AND r.extraction_at = l.extraction_at
    GROUP BY r.keyword, r.geo, CAST(r.date AS DATE)
), sums AS (
    SELECT geo, CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(sum(interest) AS HUGEINT) AS s0, count(interest) AS n0,
           CAST(sum(interest) FILTER (WHERE keyword = 'electric car') AS HUGEINT) AS s1,
           count(interest) FILTER (WHERE keyword = 'electric car') AS n1,
           CAST(sum(interest) FILTER (WHERE keyword = 'EV charger') AS HUGEINT) AS s2,
           count(interest) FILTER (WHERE keyword = 'EV charger') AS n2,
           CAST(sum(interest) FILTER (WHERE keyword = 'sodium-ion battery') AS HUGEINT) AS s3,
           count(interest) FILTER (WHERE keyword = 'sodium-ion battery') AS n3,
           CAST(sum(interest) FILTER (WHERE keyword = 'home battery') AS HUGEINT) AS s4,
           count(interest) FILTER (WHERE keyword = 'home battery') AS n4
    FROM series GROUP BY geo, month
)
SELECT geo, month,
       CASE WHEN n0 > 0 THEN CAST(CAST(sign(s0) * ((200 * abs(s0) + n0) // (2 * n0)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS interest_all,
       CASE WHEN n1 > 0 THEN CAST(CAST(sign(s1) * ((200 * abs(s1) + n1) // (2 * n1)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS electric_car,
       CASE WHEN n2 > 0 THEN CAST(CAST(sign(s2) * ((200 * abs(s2) + n2) // (2 * n2)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS ev_charger,
       CASE WHEN n3 > 0 THEN CAST(CAST(sign(s3) * ((200 * abs(s3) + n3) // (2 * n3)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS sodium_ion_battery,
       CASE WHEN n4 > 0 THEN CAST(CAST(sign(s4) * ((200 * abs(s4) + n4) // (2 * n4)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS home_battery
FROM sums
