-- Bars whose first landing came more than 30 days after the bar date.
WITH firsts AS (
    SELECT ticker, CAST(date AS DATE) AS date,
           min(CAST(extraction_at AS TIMESTAMPTZ)) AS ts,
           arg_min(CAST(left(extraction_at, 10) AS DATE),
                   (CAST(extraction_at AS TIMESTAMPTZ), CAST(left(extraction_at, 10) AS DATE))) AS local_day
    FROM price_bars GROUP BY ticker, CAST(date AS DATE)
)
SELECT ticker, date, timezone('UTC', ts) AS first_extraction_at,
       CAST(datediff('day', date, local_day) AS INTEGER) AS lag_days
FROM firsts
WHERE datediff('day', date, local_day) > 30
