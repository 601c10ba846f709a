-- Per municipality code, per-operator distinct counts summed per generation.
WITH stations AS (
    SELECT CAST(codigo_ibge AS INTEGER) AS codigo_ibge,
           upper(regexp_replace(empresa_estacao, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS prestadora,
           CAST(numero_estacao AS VARCHAR) AS numero_estacao,
           upper(regexp_replace(geracao, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS geracao
    FROM station_records
), level1 AS (
    SELECT codigo_ibge, prestadora, geracao, count(DISTINCT numero_estacao) AS n
    FROM stations WHERE geracao IS NOT NULL GROUP BY ALL
)
SELECT codigo_ibge,
       CAST(sum(CASE WHEN geracao = '2G' THEN n END) AS BIGINT) AS tcn_2g,
       CAST(sum(CASE WHEN geracao = '3G' THEN n END) AS BIGINT) AS tcn_3g,
       CAST(sum(CASE WHEN geracao = '4G' THEN n END) AS BIGINT) AS tcn_4g,
       CAST(sum(CASE WHEN geracao = '5G' THEN n END) AS BIGINT) AS tcn_5g
FROM level1 GROUP BY codigo_ibge
