-- Every ticker's monthly mean close scaled 0-100 between its lowest and highest month.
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
), sums AS (
    SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, count(close) AS bars,
           CAST(sum(CAST(CAST(close AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) AS HUGEINT) AS s
    FROM merged GROUP BY ticker, month
), stats AS (
    SELECT ticker, month, bars,
           CASE WHEN bars > 0 THEN
               CAST(CAST(sign(s) * ((200 * abs(s) + bars * 10000000000) // (2 * bars * 10000000000)) AS DECIMAL(18,0))
                    * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))
           END AS avg_close
    FROM sums
), bounds AS (
    SELECT ticker, month, avg_close, CAST(avg_close * 100 AS HUGEINT) AS x,
           CAST(min(avg_close) OVER (PARTITION BY ticker) * 100 AS HUGEINT) AS lo,
           CAST(max(avg_close) OVER (PARTITION BY ticker) * 100 AS HUGEINT) AS hi
    FROM stats
)
SELECT ticker, month, avg_close,
       CASE WHEN hi > lo THEN CAST(CAST((2 * (x - lo) * 10000 + (hi - lo)) // (2 * (hi - lo)) AS DECIMAL(18,0))
                                   * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS normalized
FROM bounds
