"""Short-term rental market analytics on Spark.

The package turns archived listing snapshots, crawled index pages and a booking
stream into zipcode-level market statistics:

* ``functions``  column expressions (lenient parsers, labels) that stay inside
  Spark's generated code;
* ``sources``    readers for the archive manifest, CSV/gzip snapshots, stored
  tables and the booking topic;
* ``operators``  DataFrame-to-DataFrame transforms: cleaning, metrics,
  dashboard reports, booking decoding, link cataloguing, listing history;
* ``plans``      end-to-end jobs and named queries taking ``(spark, data_dir)``;
* ``streaming``  Structured Streaming jobs for bookings and landing snapshots.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
