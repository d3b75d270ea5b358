"""lakelab: everyday data-science jobs as Spark DataFrame pipelines.

The package turns raw tables (forum comments, page-view dumps, weather
observations, web logs, machine sensor readings, GPS walks, A/B test users,
colour samples and climate records) into reports, statistical tests, smoothed
series and model scores. Every operator takes and returns DataFrames, works on
many groups or series at once, and keeps the heavy lifting inside Spark SQL
expressions, shuffles and MLlib.

Layout:

* ``sources``   - table loaders, file scans, parsers (GPX, access logs) and sinks
* ``functions`` - column expressions (text, time, geo, colour, distributions)
* ``operators`` - reusable relational, statistical, smoothing and ML operators
* ``plans``     - end-to-end jobs built from the operators
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
