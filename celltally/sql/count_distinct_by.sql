-- Distinct station numbers per operator and generation.
WITH stations AS (
    SELECT CAST(codigo_ibge AS INTEGER) AS codigo_ibge,
           upper(regexp_replace(empresa_estacao, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS prestadora,
           CAST(numero_estacao AS VARCHAR) AS numero_estacao,
           upper(regexp_replace(geracao, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS geracao
    FROM station_records
)
SELECT prestadora, geracao, count(DISTINCT numero_estacao) AS stations
FROM stations WHERE geracao IS NOT NULL GROUP BY ALL
