-- Rows, distinct rows and repeats of each table of the copy warehouse.
SELECT * , n_rows - n_distinct_rows AS n_repeats FROM (
SELECT 'location_roots' AS table_name, (SELECT count(*) FROM location_roots) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM location_roots)) AS n_distinct_rows
UNION ALL SELECT 'datasets', (SELECT count(*) FROM datasets), (SELECT count(*) FROM (SELECT DISTINCT * FROM datasets))
UNION ALL SELECT 'catalog_tables', (SELECT count(*) FROM catalog_tables), (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_tables))
UNION ALL SELECT 'copy_defaults', (SELECT count(*) FROM copy_defaults), (SELECT count(*) FROM (SELECT DISTINCT * FROM copy_defaults))
UNION ALL SELECT 'copy_entries', (SELECT count(*) FROM copy_entries), (SELECT count(*) FROM (SELECT DISTINCT * FROM copy_entries))
UNION ALL SELECT 'copy_events', (SELECT count(*) FROM copy_events), (SELECT count(*) FROM (SELECT DISTINCT * FROM copy_events))
UNION ALL SELECT 'series_definitions', (SELECT count(*) FROM series_definitions), (SELECT count(*) FROM (SELECT DISTINCT * FROM series_definitions))
UNION ALL SELECT 'indicator_values', (SELECT count(*) FROM indicator_values), (SELECT count(*) FROM (SELECT DISTINCT * FROM indicator_values))
)
