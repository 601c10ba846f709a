-- Municipality dimension: codes as integers, names without outer Unicode spaces.
SELECT CAST(codigo_municipio_completo AS INTEGER) AS cod_ibge,
       regexp_replace(nome_municipio, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS municipio,
       CAST(cod_uf AS INTEGER) AS cod_uf,
       regexp_replace(uf, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS uf
FROM municipality_sheet
