"""starmart: a PySpark engine that turns raw road-crash extracts into a star schema,
profiles the data, answers dimensional queries and mines association rules.

Sub-packages:

* ``functions``  Column -> Column expressions (calendar, text, id decoding, measures).
* ``sources``    readers and writers: preamble CSV extracts, numbered report lines, sinks.
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, joins, OLAP, quality, mining).
* ``plans``      whole jobs over a folder of tables, one function per query.
* ``streaming``  the incremental monthly totals job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
