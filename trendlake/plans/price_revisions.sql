-- Bars whose non-NULL close took at least two distinct values across fetches.
WITH rows AS (
    SELECT ticker, CAST(date AS DATE) AS date, close, CAST(extraction_at AS TIMESTAMPTZ) AS ts
    FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close)
)
SELECT ticker, date, CAST(count(DISTINCT close) AS INTEGER) AS versions,
       arg_min(close, (ts, close)) AS first_close,
       arg_max(close, (ts, close)) AS last_close,
       min(close) AS min_close, max(close) AS max_close
FROM rows GROUP BY ticker, date
HAVING count(DISTINCT close) >= 2
