-- Merged price history: one current row per (ticker, bar date), latest stamp winning.
WITH rows AS (
    SELECT ticker, CAST(date AS DATE) AS date, open, high, low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           volume, extraction_at, CAST(extraction_at AS TIMESTAMPTZ) AS ts
    FROM price_bars
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY ts DESC,
                 close DESC NULLS LAST,
                 CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
                 CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
                 CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST,
                 volume DESC NULLS LAST) AS rn
    FROM rows
), keys AS (
    SELECT ticker, date, min(ts) AS first_seen, CAST(count(DISTINCT extraction_at) AS INTEGER) AS fetches
    FROM rows GROUP BY ticker, date
)
SELECT r.ticker, r.date, r.open, r.high, r.low, r.close, r.volume,
       timezone('UTC', r.ts) AS extraction_at, timezone('UTC', k.first_seen) AS first_seen, k.fetches
FROM ranked r JOIN keys k USING (ticker, date)
WHERE r.rn = 1
