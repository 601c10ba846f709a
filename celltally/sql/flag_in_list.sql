-- Each municipality row with its state-capital flag.
SELECT CAST(codigo_municipio_completo AS INTEGER) AS cod_ibge,
       regexp_replace(nome_municipio, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS municipio,
       CASE WHEN CAST(codigo_municipio_completo AS INTEGER) IN (
                1100205, 1200401, 1302603, 1400100, 1501402, 1600303, 1721000, 2111300, 2211001,
                2304400, 2408102, 2507507, 2611606, 2704302, 2800308, 2927408, 3106200, 3205309,
                3304557, 3550308, 4106902, 4205407, 4314902, 5002704, 5103403, 5208707, 5300108)
            THEN 'SIM' ELSE 'NÃO' END AS capital
FROM municipality_sheet
