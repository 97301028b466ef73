"""Spark-native ingestion and analysis of indicator panels.

An indicator panel records one value per entity, indicator and period, for
example the economic output of every area in every year. This package turns the
raw deliveries of such a panel (paged JSON entity feeds, wide CSV sheets and
zipped downloads) into dimension and fact tables, keeps them current across
releases and answers the standard questions asked of them, all as lazy Spark
DataFrame plans.

Modules:

* ``sources``   - reading raw deliveries: feed pages, sheets, archives, CSV snapshots.
* ``functions`` - column expressions: cell parsing, measure casts, growth, names.
* ``operators`` - reusable relational building blocks: latest-per-key, ranking,
  series windows, validity histories, versioned tables.
* ``plans``     - named jobs that read the source tables and answer one question.
* ``streaming`` - micro-batch maintenance of the current dimension and fact tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
