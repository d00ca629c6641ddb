-- The twenty slowest finished attempts (SUBMITTED to DONE), ties by entry and attempt.
WITH ev AS (SELECT DISTINCT * FROM copy_events WHERE state IN ('SUBMITTED', 'DONE')),
a AS (SELECT entry_id, attempt,
             min(event_time) FILTER (WHERE state = 'SUBMITTED') AS sub,
             min(event_time) FILTER (WHERE state = 'DONE') AS done,
             first(run_id ORDER BY event_id) AS run_id,
             first(source ORDER BY event_id) AS source,
             first(target ORDER BY event_id) AS target
      FROM ev GROUP BY entry_id, attempt),
d AS (SELECT *, (epoch_us(done) - epoch_us(sub)) / 1000000.0 AS duration_s
      FROM a WHERE sub IS NOT NULL AND done IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY duration_s DESC, entry_id, attempt) AS INTEGER) AS rank,
       run_id, entry_id, attempt, source, target, duration_s
FROM d ORDER BY duration_s DESC, entry_id, attempt LIMIT 20
