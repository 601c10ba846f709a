-- Most recent assignment per municipality, in force or not.
WITH dated AS (
    SELECT co_municipio_ibge AS cod_ibge, cn,
           regexp_replace(dt_inicio_vigencia_cn, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS start_text
    FROM area_code_history
)
SELECT cod_ibge, cn,
       CASE WHEN regexp_full_match(start_text, '\d{1,2}/\d{1,2}/\d{4}')
            THEN CAST(try_strptime(start_text, '%d/%m/%Y') AS DATE) END AS start_date
FROM dated
QUALIFY row_number() OVER (
    PARTITION BY cod_ibge
    ORDER BY CASE WHEN regexp_full_match(start_text, '\d{1,2}/\d{1,2}/\d{4}')
                  THEN try_strptime(start_text, '%d/%m/%Y') END DESC NULLS LAST,
             cn DESC NULLS LAST) = 1
