"""edusignal: turn raw lead, learning-activity and sales exports into one scored
profile per student, on Spark.

Layers:

* ``functions`` - column rules (key validation, phone/channel/event-name
  normalisation, strict timestamp and lenient number parsing);
* ``sources`` - reading raw tables (Parquet or header CSV) and writing layers;
* ``operators`` - table operators (latest row per key, rollups, scoring,
  sessions, streaks, skew-safe sequencing, connected components, sketches);
* ``plans`` - the Silver, Gold, report, quality, refresh and model jobs;
* ``streaming`` - Structured Streaming versions of the Silver and rollup jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
