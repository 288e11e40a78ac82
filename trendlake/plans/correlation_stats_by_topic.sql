-- Rolling 3, 6 and 12-row correlations of price with interest and views per topic.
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
), joined AS (
    SELECT t.topic_id, p.month, p.avg_close AS oil_avg_usd, p.min_close AS oil_min_usd, p.max_close AS oil_max_usd,
           CASE WHEN i.icnt > 0 THEN CAST(CAST(sign(i.isum) * ((200 * abs(i.isum) + i.icnt) // (2 * i.icnt)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS interest_all,
           CAST(v.vs AS BIGINT) AS wiki_views_total, CASE WHEN v.vn > 0 THEN CAST(CAST(sign(v.vs) * ((200 * abs(v.vs) + v.vn) // (2 * v.vn)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS wiki_views_avg_daily
    FROM topic_rows t
    JOIN stats p ON p.ticker = t.ticker
    JOIN topic_interest i ON i.topic_id = t.topic_id AND i.month = p.month
    JOIN article_views v ON v.article = t.article AND v.month = p.month
    WHERE p.month BETWEEN DATE '2000-01-01' AND DATE '2050-12-01'
), bounds AS (
    SELECT *, CAST(oil_avg_usd * 100 AS HUGEINT) AS oc,
           CAST(min(oil_avg_usd) OVER (PARTITION BY topic_id) * 100 AS HUGEINT) AS olo,
           CAST(max(oil_avg_usd) OVER (PARTITION BY topic_id) * 100 AS HUGEINT) AS ohi,
           CAST(wiki_views_total AS HUGEINT) * 100 AS wc,
           CAST(min(wiki_views_total) OVER (PARTITION BY topic_id) AS HUGEINT) * 100 AS wlo,
           CAST(max(wiki_views_total) OVER (PARTITION BY topic_id) AS HUGEINT) * 100 AS whi
    FROM joined
), panel AS (
    SELECT topic_id, month, year(month) AS year, quarter(month) AS quarter, rpad(monthname(month), 9, ' ') AS month_name,
           oil_avg_usd, oil_min_usd, oil_max_usd, interest_all, wiki_views_total, wiki_views_avg_daily,
           CASE WHEN ohi > olo THEN CAST(CAST((2 * (oc - olo) * 10000 + (ohi - olo)) // (2 * (ohi - olo)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS oil_normalized,
           CASE WHEN whi > wlo THEN CAST(CAST((2 * (wc - wlo) * 10000 + (whi - wlo)) // (2 * (whi - wlo)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS wiki_normalized
    FROM bounds
), terms AS (
    SELECT topic_id, month, CASE WHEN oil_avg_usd IS NOT NULL AND interest_all IS NOT NULL THEN 1 ELSE 0 END AS n0, CASE WHEN oil_avg_usd IS NOT NULL AND interest_all IS NOT NULL THEN CAST(oil_avg_usd * 100 AS HUGEINT) END AS x0, CASE WHEN oil_avg_usd IS NOT NULL AND interest_all IS NOT NULL THEN CAST(interest_all * 100 AS HUGEINT) END AS y0, CASE WHEN oil_avg_usd IS NOT NULL AND wiki_views_total IS NOT NULL THEN 1 ELSE 0 END AS n1, CASE WHEN oil_avg_usd IS NOT NULL AND wiki_views_total IS NOT NULL THEN CAST(oil_avg_usd * 100 AS HUGEINT) END AS x1, CASE WHEN oil_avg_usd IS NOT NULL AND wiki_views_total IS NOT NULL THEN CAST(wiki_views_total * 100 AS HUGEINT) END AS y1 FROM panel
)
SELECT * FROM (
    SELECT topic_id, month, CAST(3 AS INTEGER) AS window_months, CASE WHEN sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y0 * y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0 THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y0 * y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_interest, CASE WHEN sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y1 * y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0 THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y1 * y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_wiki FROM terms
    UNION ALL
    SELECT topic_id, month, CAST(6 AS INTEGER) AS window_months, CASE WHEN sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y0 * y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0 THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y0 * y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_interest, CASE WHEN sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y1 * y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0 THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y1 * y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_wiki FROM terms
    UNION ALL
    SELECT topic_id, month, CAST(12 AS INTEGER) AS window_months, CASE WHEN sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y0 * y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0 THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y0 * y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y0) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_interest, CASE WHEN sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y1 * y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0 THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y1 * y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y1) OVER (PARTITION BY topic_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_wiki FROM terms
) ORDER BY topic_id, month, window_months
