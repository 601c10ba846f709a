-- Each distinct count text as an integer, halves rounded away from zero.
WITH texts AS (
    SELECT numero_de_medidas AS raw FROM indicator_records
    UNION
    SELECT numero_de_coletores FROM indicator_records
)
SELECT raw,
       CASE WHEN regexp_full_match(raw, '\s*[+-]?\d+(\.\d+)?\s*')
            THEN try_cast(round(CAST(trim(raw) AS DOUBLE)) AS INTEGER) END AS value
FROM texts
