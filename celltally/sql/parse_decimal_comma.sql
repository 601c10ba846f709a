-- Each distinct indicator value text as a number, commas read as points.
SELECT raw,
       CASE WHEN regexp_full_match(replace(raw, ',', '.'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN CAST(trim(replace(raw, ',', '.')) AS DOUBLE)
            WHEN regexp_full_match(raw, '\s*(?i:nan)\s*') THEN CAST('NaN' AS DOUBLE) END AS value
FROM (SELECT DISTINCT resultado AS raw FROM indicator_records)
