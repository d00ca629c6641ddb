-- Entry value if the entry names the key, else the run's value if the run names it, else the default.
SELECT e.entry_id, e.run_id, e.seq_no,
  CASE WHEN list_contains(e.given_keys, 'writeDisposition') THEN e.write_disposition
       WHEN list_contains(d.given_keys, 'writeDisposition') THEN d.write_disposition ELSE 'truncate' END AS write_disposition,
  CASE WHEN list_contains(e.given_keys, 'detectSchema') THEN e.detect_schema
       WHEN list_contains(d.given_keys, 'detectSchema') THEN d.detect_schema ELSE 'true' END AS detect_schema,
  CASE WHEN list_contains(e.given_keys, 'targetDatasetLocation') THEN e.target_dataset_location
       WHEN list_contains(d.given_keys, 'targetDatasetLocation') THEN d.target_dataset_location ELSE NULL END AS target_dataset_location,
  CASE WHEN list_contains(e.given_keys, 'numWorkers') THEN e.num_workers
       WHEN list_contains(d.given_keys, 'numWorkers') THEN d.num_workers ELSE 1 END AS num_workers,
  CASE WHEN list_contains(e.given_keys, 'maxNumWorkers') THEN e.max_num_workers
       WHEN list_contains(d.given_keys, 'maxNumWorkers') THEN d.max_num_workers ELSE 3 END AS max_num_workers,
  CASE WHEN list_contains(e.given_keys, 'workerMachineType') THEN e.worker_machine_type
       WHEN list_contains(d.given_keys, 'workerMachineType') THEN d.worker_machine_type ELSE 'n1-standard-1' END AS worker_machine_type,
  CASE WHEN list_contains(e.given_keys, 'zone') THEN e.zone
       WHEN list_contains(d.given_keys, 'zone') THEN d.zone ELSE 'australia-southeast1-a' END AS zone
FROM copy_entries e LEFT JOIN copy_defaults d USING (run_id)
