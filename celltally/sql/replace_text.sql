-- Each distinct service label with the mobile service renamed.
SELECT raw, replace(raw, 'Telefonia Móvel', 'SMP') AS replaced
FROM (SELECT DISTINCT servico AS raw FROM indicator_records)
