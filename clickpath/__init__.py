"""clickpath: clickstream marketing attribution on Spark.

The package rebuilds app sessions from open/close markers, attributes billed
purchases to the campaign and channel that started their session, and reports
the leading campaigns and channels.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own DataFrame and SQL
operators, so Catalyst plans and distributes the work.

Sub-packages:

* ``functions`` - column expressions (payload repair and parsing, exact money sums).
* ``sources``   - readers and writers (event tables, CSV exports, CSV reports).
* ``operators`` - sessionization, attribution, reports and data-quality checks.
* ``plans``     - composed jobs: query functions of ``(spark, data_dir)``, the SQL
  reports and the batch job with its command line.
* ``streaming`` - incremental and Structured Streaming forms of the pipeline.
"""

__version__ = "0.1.0"
