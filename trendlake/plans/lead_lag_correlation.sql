-- Correlation of each topic's monthly price with its interest shifted by -6 to 6 months.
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
           CAST(sum(CAST(CAST(close AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) AS HUGEINT) AS s,
           min(close) AS lo, max(close) AS hi
    FROM merged GROUP BY ticker, month
), stats AS (
    SELECT ticker, month, bars,
           CAST(round(CAST(lo AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)) AS min_close,
           CAST(round(CAST(hi AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)) AS max_close,
           CASE WHEN bars > 0 THEN
               CAST(CAST(sign(s) * ((200 * abs(s) + bars * 10000000000) // (2 * bars * 10000000000)) AS DECIMAL(18,0))
                    * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))
           END AS avg_close
    FROM sums
), topic_rows AS (
    SELECT topic_id, ticker, article, coalesce(geo, '') AS geo, keywords FROM topics
), topic_keywords AS (
    SELECT DISTINCT topic_id, geo, unnest(list_distinct(keywords)) AS keyword FROM topic_rows
), full_rows AS (
    SELECT * FROM interest_records WHERE starts_with(timeframe, '2015-01-01 ')
), fetches AS (
    SELECT DISTINCT keyword, geo, extraction_at, CAST(extraction_at AS TIMESTAMPTZ) AS ts FROM full_rows
), latest AS (
    SELECT keyword, geo, arg_max(extraction_at, (ts, extraction_at)) AS extraction_at FROM fetches GROUP BY keyword, geo
), series AS (
    SELECT r.keyword, r.geo, CAST(r.date AS DATE) AS date, max(r.interest) AS interest
    FROM full_rows r JOIN latest l ON r.keyword = l.keyword AND r.geo = l.geo AND r.extraction_at = l.extraction_at
    GROUP BY r.keyword, r.geo, CAST(r.date AS DATE)
), topic_interest AS (
    SELECT k.topic_id, CAST(date_trunc('month', s.date) AS DATE) AS month,
           CAST(sum(s.interest) AS HUGEINT) AS isum, count(s.interest) AS icnt
    FROM topic_keywords k JOIN series s ON s.keyword = k.keyword AND s.geo = k.geo
    GROUP BY k.topic_id, month
), payloads AS (
    SELECT payload_id, extraction_at, body FROM pageview_payloads
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
), items AS (
    SELECT p.payload_id, p.extraction_at, CAST(i.idx AS INTEGER) AS item_index,
           json_extract(p.body, '$.items[' || i.idx || ']') AS item
    FROM payloads p, LATERAL (SELECT unnest(range(CAST(json_array_length(p.body, '$.items') AS BIGINT))) AS idx) i
), decoded AS (
    SELECT payload_id, item_index, CAST(extraction_at AS TIMESTAMPTZ) AS ts,
           json_extract_string(item, '$.project') AS project, json_extract_string(item, '$.article') AS article,
           json_extract_string(item, '$.access') AS access, json_extract_string(item, '$.agent') AS agent,
           json_extract_string(item, '$.granularity') AS granularity,
           TRY_CAST(json_extract_string(item, '$.views') AS BIGINT) AS views,
           CAST(try_strptime(left(coalesce(json_extract_string(item, '$.date'),
                                           json_extract_string(item, '$.timestamp')), 8), '%Y%m%d') AS DATE) AS date
    FROM items
), views AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY project, article, access, agent, granularity, date
                                     ORDER BY ts DESC, payload_id DESC, item_index DESC) AS rn
        FROM decoded WHERE date IS NOT NULL
    ) WHERE rn = 1 AND project = 'en.encyclo' AND access = 'all-access' AND agent = 'all-agents' AND granularity = 'monthly'
), article_views AS (
    SELECT article, CAST(date_trunc('month', date) AS DATE) AS month, count(views) AS vn, CAST(sum(views) AS HUGEINT) AS vs
    FROM views GROUP BY article, month
), p AS (
    SELECT t.topic_id, s.month, s.avg_close AS p FROM topic_rows t JOIN stats s ON s.ticker = t.ticker
), i AS (
    SELECT topic_id, month, CASE WHEN icnt > 0 THEN CAST(CAST(sign(isum) * ((200 * abs(isum) + icnt) // (2 * icnt)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS i FROM topic_interest
), lags AS (
    SELECT unnest(range(-6, 7)) AS lag_months
), pairs AS (
    SELECT p.topic_id, l.lag_months,
           CASE WHEN p.p IS NOT NULL AND i.i IS NOT NULL THEN 1 ELSE 0 END AS n,
           CASE WHEN p.p IS NOT NULL AND i.i IS NOT NULL THEN CAST(p.p * 100 AS HUGEINT) END AS x,
           CASE WHEN p.p IS NOT NULL AND i.i IS NOT NULL THEN CAST(i.i * 100 AS HUGEINT) END AS y
    FROM p CROSS JOIN lags l JOIN i ON i.topic_id = p.topic_id AND i.month = p.month + to_months(l.lag_months)
), lag_sums AS (
    SELECT topic_id, lag_months, CAST(sum(n) AS HUGEINT) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy,
           sum(x * x) AS sxx, sum(y * y) AS syy
    FROM pairs GROUP BY topic_id, lag_months
), grid AS (
    SELECT t.topic_id, l.lag_months FROM topics t CROSS JOIN lags l
), terms AS (
    SELECT g.topic_id, g.lag_months, coalesce(s.n, 0) AS n, s.n * s.sxy - s.sx * s.sy AS num,
           s.n * s.sxx - s.sx * s.sx AS dx, s.n * s.syy - s.sy * s.sy AS dy
    FROM grid g LEFT JOIN lag_sums s USING (topic_id, lag_months)
)
SELECT topic_id, CAST(lag_months AS INTEGER) AS lag_months, CAST(n AS INTEGER) AS pairs,
       CASE WHEN n >= 2 AND dx > 0 AND dy > 0 THEN
           CAST(round(greatest(-1.0, least(1.0, CAST(num AS DOUBLE) / (sqrt(CAST(dx AS DOUBLE)) * sqrt(CAST(dy AS DOUBLE))))), 4) AS DECIMAL(5,4))
       END AS corr
FROM terms
