"""crossload: replicate analytical tables between storage locations with Spark.

* ``crossload.operators``: writing, copying, running copy lists, checking copies.
* ``crossload.sources``: reading tables, staging files between locations.
* ``crossload.plans``: planning copy lists over a catalog snapshot.
* ``crossload.reports``: what the copy log says about runs and copies.
* ``crossload.streaming``: continuous replication and live copy status.
* ``crossload.jobs``: the planning, reporting and checking jobs over a folder of tables.
"""
