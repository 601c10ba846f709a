-- Each distinct month with -1 standing in for a missing one.
SELECT mes, coalesce(mes, -1) AS mes_or_default
FROM (SELECT DISTINCT mes FROM indicator_records)
