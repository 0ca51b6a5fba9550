"""A retail star-schema warehouse on Spark.

Staged batches of products, stores, sales and stock records are checked against
quality rules, logged, and merged into Type 1 dimensions and insert-only facts;
reports then read the star schema.  Modules:

* :mod:`stockroom.schemas` - declared tables, widths and the two modes;
* :mod:`stockroom.sources` - reading table folders and the versioned warehouse;
* :mod:`stockroom.functions` - shared column expressions;
* :mod:`stockroom.operators` - keys, constraints, rules, lookups and merges;
* :mod:`stockroom.plans` - publishing, reports, audits and the calendar;
* :mod:`stockroom.streaming` - publishing and aggregating staged sales as a stream;
* :mod:`stockroom.analytics` - sketches, basket mining, forecasting and clustering;
* :mod:`stockroom.jobs` - runnable jobs over a table folder.
"""
