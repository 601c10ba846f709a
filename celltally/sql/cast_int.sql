-- Area-code table codes as 32-bit integers.
SELECT CAST(co_municipio_ibge AS INTEGER) AS co_municipio_ibge, CAST(cn AS INTEGER) AS cn
FROM area_code_history
