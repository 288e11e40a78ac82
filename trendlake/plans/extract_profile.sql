-- Rows landed per ticker and snapshot date, with the first and last bar date covered.
SELECT ticker, CAST(left(extraction_at, 10) AS DATE) AS snapshot_date,
       count(*) AS row_count, min(CAST(date AS DATE)) AS first_date, max(CAST(date AS DATE)) AS last_date
FROM price_bars
GROUP BY ticker, snapshot_date
