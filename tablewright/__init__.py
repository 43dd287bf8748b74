"""tablewright: distributed table preparation and exploration on Spark.

The package turns the usual single-machine data-preparation workflow
(acquire, profile, clean, encode, split, scale, select features, score a
regression) into composable DataFrame operators.  Every operator is a plain
function from DataFrame to DataFrame, or a small ``fit``/``transform`` pair
whose fitted state is a handful of numbers per column.

Sub-packages:

* ``sources``   - declared-schema readers, CSV, JDBC, versioned folders, caches
* ``functions`` - column expressions (missing values, dates, code labels, math)
* ``operators`` - relational, profiling, cleaning, scaling, splitting, models
* ``plans``     - end-to-end jobs over the property and customer tables
* ``streaming`` - Structured Streaming jobs over the sales feed
"""

__version__ = "0.1.0"
