-- Landed bars failing validity checks, with the codes of every failed check.
WITH bars AS (
    SELECT ticker, date, extraction_at, close,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS o, CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS l, CASE WHEN isnan(close) THEN NULL ELSE close END AS c
    FROM price_bars
), checked AS (
    SELECT ticker, date, extraction_at, close,
           list_filter([
               CASE WHEN c IS NULL THEN 'close_missing' END,
               CASE WHEN c IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND (c < l OR c > h) THEN 'close_out_of_range' END,
               CASE WHEN h IS NOT NULL AND l IS NOT NULL AND h < l THEN 'high_below_low' END,
               CASE WHEN coalesce(o <= 0, false) OR coalesce(h <= 0, false) OR coalesce(l <= 0, false) OR coalesce(c <= 0, false)
                    THEN 'nonpositive_price' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM bars
)
SELECT * FROM checked WHERE len(reasons) > 0
