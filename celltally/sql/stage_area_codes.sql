-- Current in-force area code per municipality: latest d/m/yyyy start date
-- (undated last), then the higher code (null last).
WITH in_force AS (
    SELECT CAST(co_municipio_ibge AS INTEGER) AS cod_ibge,
           CAST(cn AS INTEGER) AS cn,
           regexp_replace(dt_inicio_vigencia_cn, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS start_text
    FROM area_code_history
    WHERE upper(regexp_replace(vigente, '^\p{Zs}+|\p{Zs}+$', '', 'g')) = 'SIM'
), dated AS (
    SELECT cod_ibge, cn,
           CASE WHEN regexp_full_match(start_text, '\d{1,2}/\d{1,2}/\d{4}')
                THEN CAST(try_strptime(start_text, '%d/%m/%Y') AS DATE) END AS start_date
    FROM in_force
)
SELECT cod_ibge, cn
FROM dated
QUALIFY row_number() OVER (PARTITION BY cod_ibge ORDER BY start_date DESC NULLS LAST, cn DESC NULLS LAST) = 1
