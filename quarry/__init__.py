"""quarry: reporting, cleaning, event-time and modelling jobs written on the
Spark DataFrame, Spark SQL, Structured Streaming and MLlib APIs.

Sub-packages:

* ``sources``   -- table, file and catalog readers and writers, scratch space
* ``functions`` -- reusable column expressions (names, kinds, UTC calendar)
* ``operators`` -- DataFrame-to-DataFrame building blocks (relational,
                   hierarchy, statistics, regression)
* ``streaming`` -- file and table streams, windowed counts, stream joins
* ``plans``     -- the runnable jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
