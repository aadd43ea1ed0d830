"""sparkdq: data-quality checks, profiling and dimensional modelling on Spark.

The package is a library of plain functions over DataFrames:

* ``sparkdq.sources``   - reading raw tables, lookups and JSON landing tables; writing
  and appending result tables; schema contracts.
* ``sparkdq.functions`` - reusable Column expressions (text cleaning, lenient date
  parsing, placeholder lists) and the shared quartile-fence routine.
* ``sparkdq.operators`` - DataFrame -> DataFrame operators: staging and cleansing,
  incremental loads and type-2 history, profiles, checks, address reconciliation and
  monitoring.
* ``sparkdq.plans``     - jobs that wire operators to the rentals and shop tables and
  write their results; every job takes ``(spark, base_dir)``.
* ``sparkdq.streaming`` - Structured Streaming versions of the loads that keep up with
  landing data.

Operators stay lazy: they build a logical plan and leave physical choices to Catalyst
and adaptive query execution.  Nothing is collected to the driver except single
scalars (a maximum, two quartiles) that Spark computes with scalar subqueries.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
