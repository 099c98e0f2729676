"""landfall: turn landed delimited files into clean, catalogued, queryable tables with Spark.

The package is organised by role:

* ``sources``   -- readers for the landing tables (messages, listings, captured lines, events).
* ``functions`` -- Column-level helpers (extensions, sizes, UTC calendar maths, delimited tokens).
* ``operators`` -- DataFrame -> DataFrame building blocks (parse, route, scan, clean, classify).
* ``plans``     -- composite jobs that write output (cleaning jobs, publish, end-to-end ingest).
* ``streaming`` -- Structured Streaming versions of the routing, alerting and ingest jobs.
"""
