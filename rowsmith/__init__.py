"""rowsmith: analytics jobs for web logs, parking tickets, clickstreams and labelled
records, written as Spark DataFrame plans.

Sub-packages:

* ``sources``   -- readers and writers for the raw tables and job outputs.
* ``functions`` -- column expressions (parsing, standardising, hashing).
* ``operators`` -- table-level operators, DataFrame in, DataFrame out.
* ``plans``     -- end-to-end jobs that read the tables and return results.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
