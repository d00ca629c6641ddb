-- Entries per run by state of their latest attempt, rows written and the last event time.
WITH ev AS (SELECT DISTINCT * FROM copy_events),
latest AS (SELECT entry_id, max(attempt) AS attempt FROM ev GROUP BY entry_id),
a AS (SELECT ev.* FROM ev JOIN latest USING (entry_id, attempt)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entry_id
                               ORDER BY (state IN ('DONE', 'FAILED', 'CANCELLED')) DESC, event_time DESC, event_id DESC) AS rn
  FROM a),
status AS (SELECT entry_id, state, state IN ('DONE', 'FAILED', 'CANCELLED') AS finished, rows_written FROM ranked WHERE rn = 1),
per AS (SELECT e.run_id, e.entry_id, s.state, s.finished, s.rows_written
        FROM copy_entries e LEFT JOIN status s USING (entry_id)),
c AS (SELECT run_id,
             count(*) AS n_entries,
             count(*) FILTER (WHERE state = 'DONE') AS n_done,
             count(*) FILTER (WHERE state = 'FAILED') AS n_failed,
             count(*) FILTER (WHERE state = 'CANCELLED') AS n_cancelled,
             count(*) FILTER (WHERE finished = false) AS n_unfinished,
             count(*) FILTER (WHERE state IS NULL) AS n_not_submitted,
             sum(rows_written) FILTER (WHERE state = 'DONE') AS rows_written
      FROM per GROUP BY run_id),
l AS (SELECT run_id, max(event_time) AS last_event_at FROM copy_events GROUP BY run_id)
SELECT d.run_id,
       coalesce(c.n_entries, 0) AS n_entries, coalesce(c.n_done, 0) AS n_done,
       coalesce(c.n_failed, 0) AS n_failed, coalesce(c.n_cancelled, 0) AS n_cancelled,
       coalesce(c.n_unfinished, 0) AS n_unfinished, coalesce(c.n_not_submitted, 0) AS n_not_submitted,
       coalesce(c.rows_written, 0) AS rows_written, l.last_event_at
FROM copy_defaults d LEFT JOIN c USING (run_id) LEFT JOIN l USING (run_id)
