"""terrace: layered (bronze, silver, gold) analytics on PySpark.

The package turns raw travel-arrival records and their reference data
(port and code lookups, city demographics, airports, monthly land
temperatures) into typed, decoded, normalized and published tables, and
answers analyst questions over them.  Everything is expressed with the
DataFrame API so Catalyst plans the work and it scales with the cluster.

Subpackages:

* ``functions``  - column-level scalar functions (dates, numbers, text).
* ``operators``  - reusable DataFrame -> DataFrame operators (casts,
  renames, joins, dedup, keys, checks, sketches).
* ``sources``    - scans, sinks, the layer catalog and the codebook reader.
* ``plans``      - the dataset jobs (bronze, silver, gold, refresh) and the
  analyst queries built from the operators.
* ``streaming``  - Structured Streaming versions of the arrival loads.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
