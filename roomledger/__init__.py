"""Hotel operations analytics on Spark.

Batch reports (occupancy, revenue, guest spend), warehouse loads, calendar
jobs and a streaming review monitor, all written as DataFrame / Spark SQL /
Structured Streaming plans so that Catalyst plans and distributes the work.

Packages:

* ``sources``   - declared table schemas, operational and warehouse readers/writers.
* ``functions`` - reusable column expressions (calendar maths, review line codec).
* ``operators`` - DataFrame-to-DataFrame jobs: reports, joins, validation.
* ``streaming`` - the review monitor as Structured Streaming queries.
* ``plans``     - runnable jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
