"""rxledger: batch and streaming analytics over prescription-claims staging data
on Apache Spark.

Subpackages:

- ``functions``: column expressions (lenient number parsing, names, months, ids)
- ``operators``: lazy ``DataFrame -> DataFrame`` steps (cleaning, reports,
  summaries, quality checks, history, approximations, models)
- ``sources``: reading and writing datasets (format detection, CSV lines,
  compressed reports, snapshots, partitioned tables)
- ``plans``: whole jobs and table-level entry points taking a session and paths
- ``streaming``: incremental versions of the reports over landing folders
- ``session``: the session settings the plans are designed around
"""

__version__ = "0.1.0"
