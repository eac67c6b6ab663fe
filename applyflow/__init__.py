"""applyflow: Spark jobs for a store of job applications.

The package turns the data work of a single-user application tracker into
DataFrame-to-DataFrame functions: posting extraction from fetched pages,
de-duplicated ingest, batched table changes, listings and reports.

Layout:

- ``applyflow.schema``: the stored table's columns, types and defaults.
- ``applyflow.sources``: reading, migrating, versioning and exporting tables.
- ``applyflow.functions``: column expressions and ordering helpers.
- ``applyflow.operators``: the operators, grouped by kind of work.
- ``applyflow.plans``: whole jobs over a folder of tables.
- ``applyflow.streaming``: Structured Streaming versions of the ingest and
  change jobs.
"""

__version__ = "0.1.0"
__all__ = ["schema"]
