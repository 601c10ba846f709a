-- Each distinct operator spelling with its trimmed, upper-cased label.
SELECT raw, upper(regexp_replace(raw, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS label
FROM (SELECT DISTINCT empresa_estacao AS raw FROM station_records)
