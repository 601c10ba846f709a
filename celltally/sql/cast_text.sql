-- Each distinct station number as decimal text.
SELECT number, CAST(number AS VARCHAR) AS text
FROM (SELECT DISTINCT numero_estacao AS number FROM station_records)
