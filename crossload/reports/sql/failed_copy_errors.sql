-- Failed attempts grouped by the first three words of the error's first line.
WITH f AS (SELECT DISTINCT * FROM copy_events WHERE state = 'FAILED')
SELECT array_to_string(list_slice(string_split(split_part(error, chr(10), 1), ' '), 1, 3), ' ') AS error_kind,
       count(*) AS n_failures, count(DISTINCT entry_id) AS n_entries, count(DISTINCT run_id) AS n_runs,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM f GROUP BY 1
