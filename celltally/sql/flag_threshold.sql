-- Raw indicator rows: measurement count as an integer and whether it reaches 109.
WITH typed AS (
    SELECT numero_de_medidas,
           CASE WHEN regexp_full_match(numero_de_medidas, '\s*[+-]?\d+(\.\d+)?\s*')
                THEN try_cast(round(CAST(trim(numero_de_medidas) AS DOUBLE)) AS INTEGER) END AS medidas
    FROM indicator_records
)
SELECT numero_de_medidas, medidas, CASE WHEN medidas >= 109 THEN 1 ELSE 0 END AS flag FROM typed
