-- Staged station rows with no operator or no station number, once per failed column.
WITH stations AS (
    SELECT CAST(codigo_ibge AS INTEGER) AS codigo_ibge,
           upper(regexp_replace(empresa_estacao, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS prestadora,
           CAST(numero_estacao AS VARCHAR) AS numero_estacao,
           upper(regexp_replace(geracao, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS geracao
    FROM station_records
)
SELECT 'prestadora' AS column_name, codigo_ibge, prestadora, numero_estacao, geracao FROM stations WHERE prestadora IS NULL
UNION ALL
SELECT 'numero_estacao', codigo_ibge, prestadora, numero_estacao, geracao FROM stations WHERE numero_estacao IS NULL
