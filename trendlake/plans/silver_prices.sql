-- The latest snapshot date's bars typed for silver.
WITH d AS (SELECT max(left(extraction_at, 10)) AS day FROM price_bars)
SELECT CAST(date AS DATE) AS date, timezone('UTC', CAST(extraction_at AS TIMESTAMPTZ)) AS extraction_at, ticker,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close_price
FROM price_bars, d WHERE starts_with(extraction_at, d.day)
