-- Municipality codes listed more than once.
WITH muni AS (
    SELECT CAST(codigo_municipio_completo AS INTEGER) AS cod_ibge,
           regexp_replace(nome_municipio, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS municipio,
           CAST(cod_uf AS INTEGER) AS cod_uf,
           regexp_replace(uf, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS uf
    FROM municipality_sheet
), area_rows AS (
    SELECT CAST(co_municipio_ibge AS INTEGER) AS cod_ibge, CAST(cn AS INTEGER) AS cn,
           regexp_replace(dt_inicio_vigencia_cn, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS start_text
    FROM area_code_history
    WHERE upper(regexp_replace(vigente, '^\p{Zs}+|\p{Zs}+$', '', 'g')) = 'SIM'
), areas AS (
    SELECT cod_ibge, cn FROM area_rows
    QUALIFY row_number() OVER (
        PARTITION BY cod_ibge
        ORDER BY CASE WHEN regexp_full_match(start_text, '\d{1,2}/\d{1,2}/\d{4}')
                      THEN try_strptime(start_text, '%d/%m/%Y') END DESC NULLS LAST,
                 cn DESC NULLS LAST) = 1
)
SELECT cod_ibge, count(*) AS n FROM muni WHERE cod_ibge IS NOT NULL GROUP BY cod_ibge HAVING count(*) > 1
