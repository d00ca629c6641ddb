-- Objects of one dataset whose names are equal once lower-cased.
SELECT project, dataset, lower(table_name) AS name_lower,
       list_sort(list_distinct(list(table_name))) AS names, count(*) AS n_objects
FROM catalog_tables GROUP BY project, dataset, lower(table_name) HAVING count(*) > 1
