"""cadence: a PySpark warehouse and analytics library.

It turns raw music-streaming event logs and song catalogs into star schemas, loads them with bulk, reload,
upsert and streaming patterns, and answers analytical questions over them (OLAP cubes, star-benchmark queries,
clickstream windows, web access logs, bike-share trips). Everything is a DataFrame job planned by Catalyst.

Subpackages:

* ``functions``  column expressions (time parts, keys, text cleaning, access-log parsing, user functions)
* ``sources``    readers for JSON, CSV, gzip parts, text lines, zip archives, file manifests, JDBC
* ``sinks``      writers and load patterns (overwrite, append, reload, bucketed and clustered tables,
                 versioned tables, insert-ignore and upsert merges)
* ``operators``  reusable DataFrame -> DataFrame operators (cleaning, joins, windows, OLAP, top-k, keys,
                 normalization, data quality)
* ``plans``      the jobs and queries over the warehouse tables, one module per subject area
* ``streaming``  the incremental star refresh over arriving log files
"""

__version__ = "0.1.0"
