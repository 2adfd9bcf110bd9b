"""tessera: batch text retrieval, link analysis, least squares and Naive Bayes on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.  The
subpackages are:

* ``sources``   -- readers and writers for the raw inputs and the text layouts;
* ``functions`` -- column expressions shared by several operators;
* ``operators`` -- the relational steps of each job family;
* ``plans``     -- end-to-end jobs that read a folder of tables and write results;
* ``streaming`` -- incremental versions of the jobs on Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
