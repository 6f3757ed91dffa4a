"""webhealth: web-community health analytics on Spark.

The library answers one question over a web crawl: which communities of web
sites have gone offline?  It validates archive records, decodes HTML
responses, extracts links, reduces them to a graph of registrable (apex)
domains, finds communities by label propagation, ranks sites by PageRank,
turns a liveness checker's probe log into one verdict per domain, and scores
each community's health.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own DataFrame API, so Catalyst plans it and the work runs on executors.
Python runs inside tasks only where Spark has no built-in for the job
(gzip and chunked HTTP bodies, HTTP probing).

Sub-packages:

* ``sources``    reading the input tables; CSV / JSON exports and imports
* ``functions``  column expressions shared by the operators (HTTP, HTML, URLs)
* ``operators``  the relational and graph operators
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
