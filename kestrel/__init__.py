"""kestrel: batch analytics on Spark for web access logs, flight star schemas and
customer-response modelling.

Every operator takes and returns DataFrames; nothing collects row-level data to the
driver. The sub-packages are:

- ``sources``    readers and writers (text with line positions, typed CSV, catalog tables, report sinks)
- ``functions``  column expressions (log grammar, browser families, score-line parsing, hashing)
- ``operators``  table operators (flights, web logs, features, models, evaluation, global ordering)
- ``plans``      whole jobs and named queries over a data folder
- ``streaming``  Structured Streaming versions of the log and flight counters
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
