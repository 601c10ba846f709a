-- Rows per raw table.
SELECT 'municipality_sheet' AS table_name, count(*) AS rows FROM municipality_sheet
UNION ALL SELECT 'area_code_history', count(*) FROM area_code_history
UNION ALL SELECT 'station_records', count(*) FROM station_records
UNION ALL SELECT 'indicator_records', count(*) FROM indicator_records
