-- Cleaned station rows, other columns passed through.
SELECT CAST(codigo_ibge AS INTEGER) AS codigo_ibge,
       upper(regexp_replace(empresa_estacao, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS prestadora,
       CAST(numero_estacao AS VARCHAR) AS numero_estacao,
       upper(regexp_replace(geracao, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS geracao,
       uf, municipio, tecnologia, faixa_mhz, latitude, longitude, endereco, data_licenciamento
FROM station_records
