-- Rows each landed snapshot date gives to the three silver tables; NULL where a feed has nothing usable that day.
WITH dates AS (
    SELECT left(extraction_at, 10) AS day FROM price_bars
    UNION SELECT left(extraction_at, 10) FROM interest_records
    UNION SELECT left(extraction_at, 10) FROM pageview_payloads
), prices AS (
    SELECT left(extraction_at, 10) AS day, count(*) AS n FROM price_bars GROUP BY day
), interest AS (
    SELECT left(extraction_at, 10) AS day, 4 * count(DISTINCT (extraction_at, date)) AS n FROM interest_records
    WHERE geo = '' AND keyword IN ('electric car', 'EV charger', 'sodium-ion battery', 'home battery') GROUP BY day
), items AS (
    SELECT left(extraction_at, 10) AS day, unnest(json_extract(body, '$.items[*]')) AS item FROM pageview_payloads
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
), views AS (
    SELECT day, count(*) AS n, count(try_strptime(left(coalesce(json_extract_string(item, '$.date'),
                                                               json_extract_string(item, '$.timestamp')), 8), '%Y%m%d')) AS good
    FROM items GROUP BY day
)
SELECT CAST(day AS DATE) AS snapshot_date, p.n AS price_rows, i.n AS interest_rows, v.good AS pageview_rows,
       coalesce(v.n - v.good, 0) AS quarantined_items,
       p.n IS NOT NULL AND i.n IS NOT NULL AND v.n IS NOT NULL AS complete
FROM dates LEFT JOIN prices p USING (day) LEFT JOIN interest i USING (day) LEFT JOIN views v USING (day)
