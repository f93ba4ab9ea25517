"""tripmart: taxi-trip data jobs written as Spark DataFrame, SQL and Structured Streaming plans.

Subpackages:

- ``functions``: column expressions (tokenising, CSV and JSON fields, money in cents).
- ``operators``: DataFrame-to-DataFrame building blocks (filters, joins, aggregates, ordering,
  per-file line numbering, user-code hooks).
- ``sources`` / ``sinks``: file sets, CSV and text files, message topics, JDBC and sharded text output.
- ``plans``: the batch jobs (daily mart, payment reports, word counts, landing audits, warehouse loads).
- ``streaming``: the running reports over a message topic.
"""

__all__ = ["schemas"]
