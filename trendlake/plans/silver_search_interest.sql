-- The latest tracked snapshot date's wide interest as long silver rows, NULL cells kept.
WITH tracked AS (
    SELECT * FROM interest_records
    WHERE geo = '' AND keyword IN ('electric car', 'EV charger', 'sodium-ion battery', 'home battery')
), wide AS (
    SELECT extraction_at, date,
           max(interest) FILTER (WHERE keyword = 'electric car') AS k1,
           max(interest) FILTER (WHERE keyword = 'EV charger') AS k2,
           max(interest) FILTER (WHERE keyword = 'sodium-ion battery') AS k3,
           max(interest) FILTER (WHERE keyword = 'home battery') AS k4
    FROM tracked GROUP BY extraction_at, date
), d AS (SELECT max(left(extraction_at, 10)) AS day FROM tracked), chosen AS (
    SELECT w.* FROM wide w, d WHERE starts_with(w.extraction_at, d.day)
)
SELECT CAST(date AS DATE) AS date, timezone('UTC', CAST(extraction_at AS TIMESTAMPTZ)) AS extraction_at, keyword, interest
FROM (
    SELECT date, extraction_at, 'electric car' AS keyword, k1 AS interest FROM chosen
    UNION ALL SELECT date, extraction_at, 'EV charger', k2 FROM chosen
    UNION ALL SELECT date, extraction_at, 'sodium-ion battery', k3 FROM chosen
    UNION ALL SELECT date, extraction_at, 'home battery', k4 FROM chosen
)
