-- Wide worldwide interest of the four tracked keywords per fetch stamp and period.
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
)
SELECT date, k1 AS "electric car", k2 AS "EV charger", k3 AS "sodium-ion battery", k4 AS "home battery",
       extraction_at, CAST(left(extraction_at, 10) AS DATE) AS snapshot_date
FROM wide
