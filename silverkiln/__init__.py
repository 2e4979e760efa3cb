"""silverkiln: Spark jobs that turn a bucket of camera uploads into
analytics-ready tables, and the reports that keep that lake honest.

Subpackages: `functions` (column expressions), `sources` (tables, object
storage, CSV splitting), `operators` (DataFrame transformations), `plans`
(table-level reports), `pipelines` (jobs with side effects) and `streaming`
(Structured Streaming jobs).
"""
