"""sellerscope: search-funnel and advertising analytics for marketplace seller reports, on Spark.

The package turns raw report rows (search query performance, Sponsored Products and Sponsored Brands search
term reports, advertised products, targeting, business and top search term reports) into gap-filled term
panels, trend statistics, term rankings and per-product advertising scorecards.  Every analysis covers every
search term and every product in one distributed plan; selecting one term or product is a filter.

Layout:

* ``sources``   - reading the landing tables, routing uploaded files by kind, typed ingest and report sinks.
* ``functions`` - column expressions: text cleaning, date parsing and the classification rules.
* ``operators`` - DataFrame-to-DataFrame building blocks: panels, trends, rankings, ad measures, sketches.
* ``plans``     - end-to-end jobs that read a folder of landing tables and return a report DataFrame.
* ``streaming`` - incremental rollups over report rows arriving as a stream, and batch upserts.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
