"""tidemark: lineage, landing checks and broker metrics as Spark jobs.

The package turns mapping sheets and JSON schema catalogs into dataset- and
column-level lineage, checks landing folders for naming and batch
completeness, and evaluates broker dashboard panels in batch or as a stream.
Every operator is a DataFrame-to-DataFrame function that handles all
pipelines, zones or series of a table in one job.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
