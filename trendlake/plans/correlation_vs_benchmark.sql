-- Correlation of every ticker's monthly mean close with the benchmark's over shared months.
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
), bench AS (
    SELECT month, avg_close AS b FROM stats WHERE ticker = 'XBR1=F' AND avg_close IS NOT NULL
), pairs AS (
    SELECT s.ticker,
           CASE WHEN s.avg_close IS NOT NULL AND b.b IS NOT NULL THEN 1 ELSE 0 END AS n,
           CASE WHEN s.avg_close IS NOT NULL AND b.b IS NOT NULL THEN CAST(s.avg_close * 100 AS HUGEINT) END AS x,
           CASE WHEN s.avg_close IS NOT NULL AND b.b IS NOT NULL THEN CAST(b.b * 100 AS HUGEINT) END AS y
    FROM stats s LEFT JOIN bench b USING (month) WHERE s.ticker <> 'XBR1=F'
), pair_sums AS (
    SELECT ticker, CAST(sum(n) AS HUGEINT) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy, sum(x * x) AS sxx, sum(y * y) AS syy
    FROM pairs GROUP BY ticker
), terms AS (
    SELECT ticker, n, n * sxy - sx * sy AS num, n * sxx - sx * sx AS dx, n * syy - sy * sy AS dy FROM pair_sums
)
SELECT ticker, CAST(n AS INTEGER) AS months,
       CASE WHEN n >= 2 AND dx > 0 AND dy > 0 THEN
           CAST(round(greatest(-1.0, least(1.0, CAST(num AS DOUBLE) / (sqrt(CAST(dx AS DOUBLE)) * sqrt(CAST(dy AS DOUBLE))))), 4) AS DECIMAL(5,4))
       END AS corr
FROM terms
