-- Each titled record's free-text date resolved to a calendar date.
WITH news_bodies AS (
    SELECT payload_id, query, page, extraction_at, body FROM news_payloads
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
), news_elements AS (
    SELECT b.payload_id, b.query, b.page, b.extraction_at, CAST(e.idx + 1 AS INTEGER) AS position,
           json_extract(b.body, '$[' || e.idx || ']') AS el
    FROM news_bodies b, LATERAL (SELECT unnest(range(CAST(json_array_length(b.body) AS BIGINT))) AS idx) e
), news AS (
    SELECT payload_id, position, query, page,
           json_extract_string(el, '$.title') AS title, json_extract_string(el, '$.date') AS date,
           json_extract_string(el, '$.media') AS media, json_extract_string(el, '$.link') AS link,
           json_extract_string(el, '$.desc') AS "desc", extraction_at
    FROM news_elements
    WHERE json_extract_string(el, '$.title') IS NOT NULL AND json_extract_string(el, '$.title') <> ''
), trimmed AS (
    SELECT payload_id, position, extraction_at, regexp_replace(date, '^\s+|\s+$', '', 'g') AS t FROM news
), parsed AS (
    SELECT payload_id, position,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE) END AS absolute,
           CASE WHEN regexp_full_match(t, '(?i)(\d{1,9}) (menit lalu|jam lalu|hours ago|hari yang lalu|days ago)') THEN
               CAST(CAST(regexp_replace(extraction_at, '([+-]\d{2}:\d{2}|Z)$', '') AS TIMESTAMP)
                    - to_minutes(CAST(regexp_extract(t, '^(\d+)', 1) AS BIGINT) *
                      CASE lower(regexp_extract(t, '^\d+ (.*)$', 1))
                          WHEN 'menit lalu' THEN 1 WHEN 'jam lalu' THEN 60 WHEN 'hours ago' THEN 60 ELSE 1440 END) AS DATE)
           END AS relative
    FROM trimmed
)
SELECT payload_id, position, coalesce(absolute, relative) AS published_date,
       CASE WHEN absolute IS NOT NULL THEN 'absolute' WHEN relative IS NOT NULL THEN 'relative' ELSE 'unparsed' END AS date_kind
FROM parsed
