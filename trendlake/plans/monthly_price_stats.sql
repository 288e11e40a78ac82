-- Monthly count, mean, minimum and maximum of non-NULL merged closes per ticker, to cents.
-- Means round half away from zero from the exact decimal sum: q = (2|S| + n) // 2n on scaled integers.
WITH rows AS (
    SELECT ticker, CAST(date AS DATE) AS date,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           open, high, low, volume, extraction_at, CAST(extraction_at AS TIMESTAMPTZ) AS ts
    FROM price_bars
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY ts DESC, close DESC NULLS LAST,
                 CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
                 CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
                 CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST,
                 volume DESC NULLS LAST) AS rn
    FROM rows
), history AS (
    SELECT ticker, date, close FROM ranked WHERE rn = 1
), sums AS (
    SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month,
           count(close) AS bars,
           CAST(sum(CAST(CAST(close AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) AS HUGEINT) AS s,
           min(close) AS lo, max(close) AS hi
    FROM history GROUP BY ticker, month
)
SELECT ticker, month, bars,
       CASE WHEN bars > 0 THEN
           CAST(CAST(sign(s) * ((200 * abs(s) + bars * 10000000000) // (2 * bars * 10000000000)) AS DECIMAL(18,0))
                * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))
       END AS avg_close,
       CAST(round(CAST(lo AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)) AS min_close,
       CAST(round(CAST(hi AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)) AS max_close
FROM sums
