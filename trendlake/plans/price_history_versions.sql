-- Every state of each price bar: per instant the winning row, then only rows that differ from the one before.
WITH rows AS (
    SELECT ticker, CAST(date AS DATE) AS date, open, high, low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume,
           CAST(extraction_at AS TIMESTAMPTZ) AS ts
    FROM price_bars
), states AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date, ts
        ORDER BY close DESC NULLS LAST,
                 CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
                 CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
                 CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST,
                 volume DESC NULLS LAST) = 1
), changes AS (
    SELECT *, lag(ts) OVER w IS NULL OR (open, high, low, close, volume) IS DISTINCT FROM
              (lag(open) OVER w, lag(high) OVER w, lag(low) OVER w, lag(close) OVER w, lag(volume) OVER w) AS is_new
    FROM states WINDOW w AS (PARTITION BY ticker, date ORDER BY ts)
)
SELECT ticker, date, open, high, low, close, volume, timezone('UTC', ts) AS valid_from,
       timezone('UTC', lead(ts) OVER (PARTITION BY ticker, date ORDER BY ts)) AS valid_to
FROM changes WHERE is_new
