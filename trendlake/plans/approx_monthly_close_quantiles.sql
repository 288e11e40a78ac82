-- Exact monthly median and 90th percentile of merged closes: the smallest close with at least q*n closes at or below it.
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
), groups AS (
    SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, count(close) AS n, list_sort(list(close)) AS closes
    FROM merged WHERE close IS NOT NULL GROUP BY ticker, month
)
SELECT ticker, month, n, closes[CAST(ceil(0.5 * n) AS BIGINT)] AS p50, closes[CAST(ceil(0.9 * n) AS BIGINT)] AS p90
FROM groups
