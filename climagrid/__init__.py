"""climagrid: gridded climate projections as Spark DataFrame jobs.

The package turns flattened climate cubes into a long statistics table keyed by
dataset, grid cell and warming scenario; reshapes it into scenario comparisons;
exports map features and vector tiles; reconciles published tiles against
source files; and attaches statistics to addresses and arbitrary points.

Layout:

* ``functions``  - Column expressions (cell keys, quantisation, tile maths, text parsing).
* ``operators``  - DataFrame -> DataFrame operators built from those expressions.
* ``sources``    - Readers and writers (CSV, COPY text, GeoJSON lines, vector tiles,
                   NetCDF files, JDBC).
* ``plans``      - Jobs over a folder of tables, each ``job(spark, tables_dir)``.
* ``streaming``  - Incremental ingest of arriving file deliveries.
"""

__version__ = "0.1.0"
