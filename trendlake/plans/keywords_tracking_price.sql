-- Per ticker, the ten keywords whose monthly interest correlates most with its monthly mean close.
WITH bars AS (
    SELECT ticker, CAST(date AS DATE) AS date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM price_bars
    QUALIFY row_number() OVER (
        PARTITION BY ticker, CAST(date AS DATE)
        ORDER BY CAST(extraction_at AS TIMESTAMPTZ) DESC, CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST) = 1
), prices AS (
    SELECT ticker, date_trunc('month', date) AS month, CAST(sum(CAST(close AS DECIMAL(28,10))) AS DECIMAL(38,10)) AS s, count(close) AS n
    FROM bars GROUP BY ALL
), p AS (
    SELECT ticker, month, (2 * CAST(s * 10000000000 AS HUGEINT) + n * 100000000) // (2 * n * 100000000) / 100 AS x
    FROM prices WHERE n > 0
), latest AS (
    SELECT keyword, arg_max(extraction_at, (CAST(extraction_at AS TIMESTAMPTZ), extraction_at)) AS extraction_at
    FROM interest_records WHERE starts_with(timeframe, '2015-01-01 ') AND geo = '' GROUP BY keyword
), days AS (
    SELECT keyword, CAST(date AS DATE) AS date, max(interest) AS interest
    FROM interest_records JOIN latest USING (keyword, extraction_at)
    WHERE starts_with(timeframe, '2015-01-01 ') AND geo = '' GROUP BY ALL
), i AS (
    SELECT keyword, date_trunc('month', date) AS month, avg(interest) AS y FROM days WHERE interest IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT ticker, keyword, CAST(count(*) AS INTEGER) AS months, CAST(round(corr(x, y), 4) AS DECIMAL(5,4)) AS corr
    FROM p JOIN i USING (month) GROUP BY ALL
    HAVING count(*) >= 24 AND min(x) < max(x) AND min(y) < max(y)
)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY abs(corr) DESC, keyword) AS INTEGER) AS rank,
       keyword, months, corr
FROM pairs QUALIFY rank <= 10
