-- Each dataset's trimmed, lower-cased location and the storage root of that location when known.
SELECT d.dataset_id, d.project, d.dataset, lower(regexp_replace(d.location, '^\s+|\s+$', '', 'g')) AS location,
       r.root_uri IS NOT NULL AS known, r.root_uri
FROM datasets d
LEFT JOIN (SELECT lower(regexp_replace(location, '^\s+|\s+$', '', 'g')) AS loc, min(root_uri) AS root_uri FROM location_roots GROUP BY 1) r
  ON r.loc = lower(regexp_replace(d.location, '^\s+|\s+$', '', 'g'))
