-- Rows, distinct rows and exact repeats of every landed table.
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS duplicate_rows FROM (
SELECT 'price_bars' AS table_name, (SELECT count(*) FROM price_bars) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM price_bars)) AS distinct_rows
UNION ALL SELECT 'interest_records', (SELECT count(*) FROM interest_records),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM interest_records))
UNION ALL SELECT 'pageview_payloads', (SELECT count(*) FROM pageview_payloads),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pageview_payloads))
UNION ALL SELECT 'price_pair_payloads', (SELECT count(*) FROM price_pair_payloads),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM price_pair_payloads))
UNION ALL SELECT 'news_payloads', (SELECT count(*) FROM news_payloads),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM news_payloads))
UNION ALL SELECT 'topics', (SELECT count(*) FROM topics),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM topics))
)
