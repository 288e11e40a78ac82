-- Monthly moves of at least 15% per ticker, typed and labelled with the ticker.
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
), prev AS (
    SELECT ticker, month, avg_close, lag(avg_close) OVER (PARTITION BY ticker ORDER BY month) AS prev_avg
    FROM stats
), cents AS (
    SELECT *, CAST(avg_close * 100 AS HUGEINT) AS c, CAST(prev_avg * 100 AS HUGEINT) AS p FROM prev
), changes AS (
    SELECT ticker, month, avg_close, prev_avg,
           CASE WHEN p <> 0 THEN CAST(CAST(sign((c - p) * p) * ((2 * abs(c - p) * 10000 + abs(p)) // (2 * abs(p))) AS DECIMAL(18,0))
                                      * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS pct_change
    FROM cents
)
SELECT ticker, month, avg_close, prev_avg, pct_change,
       CASE WHEN pct_change > 0 THEN 'spike_up' ELSE 'spike_down' END AS event_type,
       upper(left(ticker, 1)) || lower(substr(ticker, 2)) || ' ' || CASE WHEN pct_change > 0 THEN '▲' ELSE '▼' END || ' '
         || CAST(CAST(round(abs(pct_change), 1) AS DECIMAL(18,1)) AS VARCHAR) || '% vs bulan lalu' AS event_label
FROM changes WHERE pct_change IS NOT NULL AND abs(pct_change) >= 15
