-- Search keywords landed under several spellings that differ only in case or blanks.
WITH per_raw AS (
    SELECT keyword, count(*) AS n FROM interest_records GROUP BY keyword
), normal AS (
    SELECT lower(regexp_replace(regexp_replace(keyword, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized, keyword, n
    FROM per_raw
)
SELECT normalized, CAST(count(*) AS INTEGER) AS variants, list_sort(list(keyword)) AS raw_keywords, sum(n) AS row_count
FROM normal GROUP BY normalized HAVING count(*) >= 2
