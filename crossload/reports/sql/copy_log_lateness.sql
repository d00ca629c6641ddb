-- Per UTC day of event time: distinct events, those arriving over an hour late, and the longest delay.
WITH e AS (SELECT DISTINCT ON (event_id) event_id, event_time, received_at FROM copy_events)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 > 3600) AS n_late,
       max((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS max_delay_s
FROM e GROUP BY 1
