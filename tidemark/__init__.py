"""tidemark: price-feed, attendance and pet-register analytics on Spark.

The package turns landed HTTP answers of gold, coin and exchange-rate polls into
typed price tables, converts prices to Thai baht, keeps an intern attendance
table with keyed updates and monthly summaries, and loads and filters a pet
register. Every operator is a function from DataFrames to a DataFrame (or a
``Column`` helper), so the same code serves one poll or years of polls.

Layout:

* ``functions``  - Column helpers (time of day, money rounding, JSON typing, HTML).
* ``sources``    - table readers, answer selection, JSON feeds, HTTP, JDBC, SQL.
* ``operators``  - the relational work: summaries, updates, ids, checks, reports.
* ``plans``      - whole jobs over a folder of tables: read, run, write.
* ``streaming``  - Structured Streaming variants of the ingest and update jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
