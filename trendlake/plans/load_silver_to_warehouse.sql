-- Rows of each feed's latest snapshot date in the relational silver tables.
WITH loaded AS (
    SELECT 'silver.oil_prices' AS table_name, left(extraction_at, 10) AS day, count(*) AS n FROM price_bars GROUP BY day
    UNION ALL
    SELECT 'silver.ev_google_trends', left(extraction_at, 10) AS day, 4 * count(DISTINCT (extraction_at, date))
    FROM interest_records
    WHERE geo = '' AND keyword IN ('electric car', 'EV charger', 'sodium-ion battery', 'home battery') GROUP BY day
    UNION ALL
    SELECT 'silver.ev_wiki_trends', day, count(try_strptime(left(coalesce(json_extract_string(item, '$.date'),
                                                                         json_extract_string(item, '$.timestamp')), 8), '%Y%m%d'))
    FROM (
        SELECT left(extraction_at, 10) AS day, unnest(json_extract(body, '$.items[*]')) AS item FROM pageview_payloads
        WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
    ) GROUP BY day
)
SELECT table_name, arg_max(n, day) AS row_count FROM loaded GROUP BY table_name
