-- Rolling Pearson r of the panel's price with six measures over the last 3, 6 and 12 rows.
WITH price_rows AS (
    SELECT ticker, CAST(date AS DATE) AS date, open, high, low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume,
           CAST(extraction_at AS TIMESTAMPTZ) AS ts
    FROM price_bars WHERE ticker = 'XBR1=F'
), prices AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, date
            ORDER BY ts DESC, close DESC NULLS LAST,
                     CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
                     CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
                     CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST,
                     volume DESC NULLS LAST) AS rn
        FROM price_rows
    ) WHERE rn = 1
), price_m AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(close) AS pn,
           CAST(sum(CAST(CAST(close AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)) AS HUGEINT) AS ps,
           CAST(round(CAST(min(close) AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)) AS oil_min_usd,
           CAST(round(CAST(max(close) AS DECIMAL(28,10)), 2) AS DECIMAL(18,2)) AS oil_max_usd
    FROM prices GROUP BY month
), full_rows AS (
    SELECT * FROM interest_records WHERE starts_with(timeframe, '2015-01-01 ') AND geo = ''
), fetches AS (
    SELECT DISTINCT keyword, geo, extraction_at, CAST(extraction_at AS TIMESTAMPTZ) AS ts FROM full_rows
), latest AS (
    SELECT keyword, geo, arg_max(extraction_at, (ts, extraction_at)) AS extraction_at
    FROM fetches GROUP BY keyword, geo
), series AS (
    SELECT r.keyword, CAST(r.date AS DATE) AS date, max(r.interest) AS interest
    FROM full_rows r
    JOIN latest l ON r.keyword = l.keyword AND r.geo = l.geo AND r.extraction_at = l.extraction_at
    GROUP BY r.keyword, CAST(r.date AS DATE)
), interest_m AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(sum(interest) AS HUGEINT) AS s0, count(interest) AS n0,
           CAST(sum(interest) FILTER (WHERE keyword = 'electric car') AS HUGEINT) AS s1,
           count(interest) FILTER (WHERE keyword = 'electric car') AS n1,
           CAST(sum(interest) FILTER (WHERE keyword = 'EV charger') AS HUGEINT) AS s2,
           count(interest) FILTER (WHERE keyword = 'EV charger') AS n2,
           CAST(sum(interest) FILTER (WHERE keyword = 'sodium-ion battery') AS HUGEINT) AS s3,
           count(interest) FILTER (WHERE keyword = 'sodium-ion battery') AS n3,
           CAST(sum(interest) FILTER (WHERE keyword = 'home battery') AS HUGEINT) AS s4,
           count(interest) FILTER (WHERE keyword = 'home battery') AS n4
    FROM series GROUP BY month
), payloads AS (
    SELECT payload_id, extraction_at, body FROM pageview_payloads
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.items') = 'ARRAY'
), items AS (
    SELECT p.payload_id, p.extraction_at, CAST(i.idx AS INTEGER) AS item_index,
           json_extract(p.body, '$.items[' || i.idx || ']') AS item
    FROM payloads p, LATERAL (SELECT unnest(range(CAST(json_array_length(p.body, '$.items') AS BIGINT))) AS idx) i
), decoded AS (
    SELECT payload_id, item_index, CAST(extraction_at AS TIMESTAMPTZ) AS ts,
           json_extract_string(item, '$.project') AS project,
           json_extract_string(item, '$.article') AS article,
           json_extract_string(item, '$.access') AS access,
           json_extract_string(item, '$.agent') AS agent,
           json_extract_string(item, '$.granularity') AS granularity,
           TRY_CAST(json_extract_string(item, '$.views') AS BIGINT) AS views,
           CAST(try_strptime(left(coalesce(json_extract_string(item, '$.date'),
                                           json_extract_string(item, '$.timestamp')), 8), '%Y%m%d') AS DATE) AS date
    FROM items
), views AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY project, article, access, agent, granularity, date
            ORDER BY ts DESC, payload_id DESC, item_index DESC) AS rn
        FROM decoded WHERE date IS NOT NULL
    ) WHERE rn = 1 AND project = 'en.encyclo' AND access = 'all-access' AND agent = 'all-agents'
      AND granularity = 'monthly' AND article = 'Electric_car'
), views_m AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(views) AS vn,
           CAST(sum(views) AS HUGEINT) AS vs
    FROM views GROUP BY month
), joined AS (
    SELECT p.month, p.pn, p.ps, p.oil_min_usd, p.oil_max_usd, i.*, v.vn, v.vs
    FROM price_m p JOIN interest_m i USING (month) JOIN views_m v USING (month)
    WHERE p.month BETWEEN DATE '2000-01-01' AND DATE '2050-12-01'
), panel0 AS (
    SELECT month, year(month) AS year, quarter(month) AS quarter, rpad(monthname(month), 9, ' ') AS month_name,
           CASE WHEN pn > 0 THEN CAST(CAST(sign(ps) * ((200 * abs(ps) + pn * 10000000000) // (2 * pn * 10000000000)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS oil_avg_usd,
           oil_min_usd, oil_max_usd,
           CASE WHEN n0 > 0 THEN CAST(CAST(sign(s0) * ((200 * abs(s0) + n0) // (2 * n0)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS google_interest_all,
           CASE WHEN n1 > 0 THEN CAST(CAST(sign(s1) * ((200 * abs(s1) + n1) // (2 * n1)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS google_electric_car,
           CASE WHEN n2 > 0 THEN CAST(CAST(sign(s2) * ((200 * abs(s2) + n2) // (2 * n2)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS google_ev_charger,
           CASE WHEN n3 > 0 THEN CAST(CAST(sign(s3) * ((200 * abs(s3) + n3) // (2 * n3)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS google_sodium_ion_battery,
           CASE WHEN n4 > 0 THEN CAST(CAST(sign(s4) * ((200 * abs(s4) + n4) // (2 * n4)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS google_home_battery,
           CAST(vs AS BIGINT) AS wiki_views_total,
           CASE WHEN vn > 0 THEN CAST(CAST(sign(vs) * ((200 * abs(vs) + vn) // (2 * vn)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS wiki_views_avg_daily
    FROM joined
), bounds AS (
    SELECT *,
           CAST(oil_avg_usd * 100 AS HUGEINT) AS oc, CAST(min(oil_avg_usd) OVER () * 100 AS HUGEINT) AS olo,
           CAST(max(oil_avg_usd) OVER () * 100 AS HUGEINT) AS ohi,
           CAST(wiki_views_total AS HUGEINT) * 100 AS wc, CAST(min(wiki_views_total) OVER () AS HUGEINT) * 100 AS wlo,
           CAST(max(wiki_views_total) OVER () AS HUGEINT) * 100 AS whi
    FROM panel0
), panel AS (
    SELECT month, year, quarter, month_name, oil_avg_usd, oil_min_usd, oil_max_usd, google_interest_all,
           google_electric_car, google_ev_charger, google_sodium_ion_battery, google_home_battery,
           wiki_views_total, wiki_views_avg_daily,
           CASE WHEN ohi > olo THEN CAST(CAST((2 * (oc - olo) * 10000 + (ohi - olo)) // (2 * (ohi - olo)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS oil_normalized,
           CASE WHEN whi > wlo THEN CAST(CAST((2 * (wc - wlo) * 10000 + (whi - wlo)) // (2 * (whi - wlo)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS wiki_normalized
    FROM bounds
)
, terms AS (
    SELECT month, CASE WHEN oil_avg_usd IS NOT NULL AND google_interest_all IS NOT NULL THEN 1 ELSE 0 END AS n0,
           CASE WHEN oil_avg_usd IS NOT NULL AND google_interest_all IS NOT NULL THEN CAST(oil_avg_usd * 100 AS HUGEINT) END AS x0,
           CASE WHEN oil_avg_usd IS NOT NULL AND google_interest_all IS NOT NULL THEN CAST(google_interest_all * 100 AS HUGEINT) END AS y0,CASE WHEN oil_avg_usd IS NOT NULL AND google_electric_car IS NOT NULL THEN 1 ELSE 0 END AS n1,
           CASE WHEN oil_avg_usd IS NOT NULL AND google_electric_car IS NOT NULL THEN CAST(oil_avg_usd * 100 AS HUGEINT) END AS x1,
           CASE WHEN oil_avg_usd IS NOT NULL AND google_electric_car IS NOT NULL THEN CAST(google_electric_car * 100 AS HUGEINT) END AS y1,CASE WHEN oil_avg_usd IS NOT NULL AND google_ev_charger IS NOT NULL THEN 1 ELSE 0 END AS n2,
           CASE WHEN oil_avg_usd IS NOT NULL AND google_ev_charger IS NOT NULL THEN CAST(oil_avg_usd * 100 AS HUGEINT) END AS x2,
           CASE WHEN oil_avg_usd IS NOT NULL AND google_ev_charger IS NOT NULL THEN CAST(google_ev_charger * 100 AS HUGEINT) END AS y2,CASE WHEN oil_avg_usd IS NOT NULL AND google_sodium_ion_battery IS NOT NULL THEN 1 ELSE 0 END AS n3,
           CASE WHEN oil_avg_usd IS NOT NULL AND google_sodium_ion_battery IS NOT NULL THEN CAST(oil_avg_usd * 100 AS HUGEINT) END AS x3,
           CASE WHEN oil_avg_usd IS NOT NULL AND google_sodium_ion_battery IS NOT NULL THEN CAST(google_sodium_ion_battery * 100 AS HUGEINT) END AS y3,CASE WHEN oil_avg_usd IS NOT NULL AND google_home_battery IS NOT NULL THEN 1 ELSE 0 END AS n4,
           CASE WHEN oil_avg_usd IS NOT NULL AND google_home_battery IS NOT NULL THEN CAST(oil_avg_usd * 100 AS HUGEINT) END AS x4,
           CASE WHEN oil_avg_usd IS NOT NULL AND google_home_battery IS NOT NULL THEN CAST(google_home_battery * 100 AS HUGEINT) END AS y4,CASE WHEN oil_avg_usd IS NOT NULL AND wiki_views_total IS NOT NULL THEN 1 ELSE 0 END AS n5,
           CASE WHEN oil_avg_usd IS NOT NULL AND wiki_views_total IS NOT NULL THEN CAST(oil_avg_usd * 100 AS HUGEINT) END AS x5,
           CASE WHEN oil_avg_usd IS NOT NULL AND wiki_views_total IS NOT NULL THEN CAST(wiki_views_total * 100 AS HUGEINT) END AS y5
    FROM panel
)
SELECT * FROM (
    SELECT month, CAST(3 AS INTEGER) AS window_months,
           CASE WHEN sum(n0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * x0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y0 * y0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * y0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * x0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y0 * y0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y0) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_google_all,
           CASE WHEN sum(n1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * x1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y1 * y1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * y1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * x1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y1 * y1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y1) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_electric_car,
           CASE WHEN sum(n2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x2 * x2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y2 * y2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x2 * y2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x2 * x2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y2 * y2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y2) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_ev_charger,
           CASE WHEN sum(n3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x3 * x3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y3 * y3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x3 * y3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x3 * x3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y3 * y3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y3) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_sodium_ion_battery,
           CASE WHEN sum(n4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x4 * x4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y4 * y4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x4 * y4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x4 * x4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y4 * y4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y4) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_home_battery,
           CASE WHEN sum(n5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x5 * x5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y5 * y5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x5 * y5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x5 * x5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(x5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(x5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y5 * y5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) - sum(y5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * sum(y5) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_wiki
    FROM terms
    UNION ALL
    SELECT month, CAST(6 AS INTEGER) AS window_months,
           CASE WHEN sum(n0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * x0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y0 * y0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * y0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * x0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y0 * y0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y0) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_google_all,
           CASE WHEN sum(n1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * x1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y1 * y1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * y1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * x1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y1 * y1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y1) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_electric_car,
           CASE WHEN sum(n2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x2 * x2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y2 * y2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x2 * y2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x2 * x2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y2 * y2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y2) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_ev_charger,
           CASE WHEN sum(n3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x3 * x3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y3 * y3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x3 * y3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x3 * x3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y3 * y3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y3) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_sodium_ion_battery,
           CASE WHEN sum(n4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x4 * x4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y4 * y4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x4 * y4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x4 * x4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y4 * y4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y4) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_home_battery,
           CASE WHEN sum(n5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x5 * x5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y5 * y5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x5 * y5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x5 * x5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(x5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(x5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y5 * y5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) - sum(y5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) * sum(y5) OVER (ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_wiki
    FROM terms
    UNION ALL
    SELECT month, CAST(12 AS INTEGER) AS window_months,
           CASE WHEN sum(n0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * x0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y0 * y0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * y0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x0 * x0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y0 * y0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y0) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_google_all,
           CASE WHEN sum(n1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * x1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y1 * y1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * y1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x1 * x1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y1 * y1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y1) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_electric_car,
           CASE WHEN sum(n2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x2 * x2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y2 * y2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x2 * y2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x2 * x2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y2 * y2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y2) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_ev_charger,
           CASE WHEN sum(n3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x3 * x3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y3 * y3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x3 * y3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x3 * x3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y3 * y3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y3) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_sodium_ion_battery,
           CASE WHEN sum(n4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x4 * x4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y4 * y4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x4 * y4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x4 * x4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y4 * y4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y4) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_home_battery,
           CASE WHEN sum(n5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) >= 2 AND (CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x5 * x5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0 AND (CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y5 * y5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) > 0
                THEN CAST(round(greatest(-1.0, least(1.0, CAST((CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x5 * y5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE) / (sqrt(CAST((CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(x5 * x5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(x5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(x5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE)) * sqrt(CAST((CAST(sum(n5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS HUGEINT) * sum(y5 * y5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) - sum(y5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) * sum(y5) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS DOUBLE))))), 4) AS DECIMAL(5,4)) END AS corr_oil_vs_wiki
    FROM terms
) ORDER BY month, window_months
