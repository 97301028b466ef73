"""Preparing training text: near-duplicate joins, passage deduplication, quality
rules and classifiers, URL filters, licence scans, search, sharding, source mixing
and tokenizing, each as a Spark job over a table of documents."""
