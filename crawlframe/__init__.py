"""crawlframe: batch and streaming jobs over web-crawl traffic on Spark.

The library works on tables of captured HTTP requests and origin responses.
It fingerprints requests, applies stub rules, decides which stored
responses are fresh enough to reuse and what is left to fetch, tracks
sticky sessions and cookies, keeps outcome counters, queries the request
log and extracts links and records from saved pages.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions; see ``crawlframe.plans`` for end-to-end jobs.
"""

__version__ = "0.1.0"
