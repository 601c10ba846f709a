-- Each distinct start or end date text with its d/m/yyyy date.
WITH texts AS (
    SELECT dt_inicio_vigencia_cn AS raw FROM area_code_history
    UNION
    SELECT dt_fim_vigencia_cn FROM area_code_history
)
SELECT raw,
       CASE WHEN regexp_full_match(regexp_replace(raw, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}')
            THEN CAST(try_strptime(regexp_replace(raw, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '%d/%m/%Y') AS DATE)
       END AS value
FROM texts
