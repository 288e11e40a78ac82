-- Bars added, removed or changed between the two latest price snapshot dates.
WITH days AS (
    SELECT DISTINCT left(extraction_at, 10) AS d FROM price_bars
), ab AS (
    SELECT min(d) AS a, max(d) AS b FROM (SELECT d FROM days ORDER BY d DESC LIMIT 2)
), rows AS (
    SELECT ticker, CAST(date AS DATE) AS date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CAST(extraction_at AS TIMESTAMPTZ) AS ts, left(extraction_at, 10) AS d
    FROM price_bars
), state AS (
    SELECT d, ticker, date, close FROM (
        SELECT *, row_number() OVER (PARTITION BY d, ticker, date ORDER BY ts DESC, close DESC NULLS LAST) AS rn FROM rows
    ) WHERE rn = 1
), sa AS (SELECT s.* FROM state s, ab WHERE s.d = ab.a), sb AS (SELECT s.* FROM state s, ab WHERE s.d = ab.b)
SELECT coalesce(sa.ticker, sb.ticker) AS ticker, coalesce(sa.date, sb.date) AS date,
       CASE WHEN sa.ticker IS NULL THEN 'added' WHEN sb.ticker IS NULL THEN 'removed' ELSE 'changed' END AS change,
       sa.close AS close_a, sb.close AS close_b
FROM sa FULL OUTER JOIN sb ON sa.ticker = sb.ticker AND sa.date = sb.date
WHERE sa.ticker IS NULL OR sb.ticker IS NULL OR sa.close IS DISTINCT FROM sb.close
