-- Runs of at least five missing weekdays between consecutive merged bars of a ticker.
WITH price_rows AS (
    SELECT ticker, CAST(date AS DATE) AS date, open, high, low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume,
           CAST(extraction_at AS TIMESTAMPTZ) AS ts
    FROM price_bars
), merged AS (
    SELECT ticker, date, close FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, date
            ORDER BY ts DESC, close DESC NULLS LAST,
                     CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
                     CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
                     CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST,
                     volume DESC NULLS LAST) AS rn
        FROM price_rows
    ) WHERE rn = 1
), pairs AS (
    SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS d1, date AS d2 FROM merged
), counted AS (
    SELECT ticker, d1, d2,
           (floor(datediff('day', DATE '1970-01-05', d2) / 7) * 5
              + least(datediff('day', DATE '1970-01-05', d2) - floor(datediff('day', DATE '1970-01-05', d2) / 7) * 7, 5))
         - (floor(datediff('day', DATE '1970-01-05', d1 + 1) / 7) * 5
              + least(datediff('day', DATE '1970-01-05', d1 + 1) - floor(datediff('day', DATE '1970-01-05', d1 + 1) / 7) * 7, 5))
           AS missing
    FROM pairs WHERE d1 IS NOT NULL
)
SELECT ticker,
       CASE isodow(d1 + 1) WHEN 6 THEN d1 + 3 WHEN 7 THEN d1 + 2 ELSE d1 + 1 END AS gap_start,
       CASE isodow(d2 - 1) WHEN 6 THEN d2 - 2 WHEN 7 THEN d2 - 3 ELSE d2 - 1 END AS gap_end,
       CAST(missing AS INTEGER) AS missing_weekdays
FROM counted WHERE missing >= 5
