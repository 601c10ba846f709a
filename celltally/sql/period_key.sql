-- Each distinct (year, month) with its yyyyMM period; a null part adds nothing.
SELECT ano, mes,
       CAST(concat_ws('', CAST(ano AS VARCHAR), lpad(CAST(mes AS VARCHAR), 2, '0')) AS INTEGER) AS mesdatper
FROM (SELECT DISTINCT ano, mes FROM indicator_records)
