"""tremorlake: land, flatten and analyse seismic-event feeds with Spark.

The package is a set of plain functions over DataFrames and Columns:

- ``functions``  column expressions (region rules, epoch and date text, lenient numbers)
- ``operators``  DataFrame -> DataFrame building blocks (landing choice, parsing,
                 flattening, layouts, latest revision, filters, aggregates)
- ``sources``    readers and writers (tables, bronze text, silver and gold Parquet, fetch)
- ``plans``      end-to-end jobs taking ``(spark, data_dir)``: loads and analysis questions
- ``streaming``  Structured Streaming jobs over landed files

Transforms never read the wall clock: the load instant ``as_of`` is a parameter.
"""

__version__ = "0.1.0"
