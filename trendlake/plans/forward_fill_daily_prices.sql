-- A gap-free weekday close per ticker, carrying the last known close forward.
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
), bounds AS (
    SELECT ticker, min(date) AS lo, max(date) AS hi FROM merged GROUP BY ticker
), days AS (
    SELECT ticker, CAST(unnest(range(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date
    FROM bounds
), grid AS (
    SELECT d.ticker, d.date, m.close FROM days d LEFT JOIN merged m USING (ticker, date)
), filled AS (
    SELECT ticker, date,
           last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
           close IS NULL AS filled
    FROM grid
)
SELECT ticker, date, c AS close, filled FROM filled WHERE isodow(date) <= 5
