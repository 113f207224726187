"""Jobs: Silver cleaning, Gold profile, reports, quality checks, refreshes, models.

Each public query function takes ``(spark, raw_root)`` where ``raw_root`` is the
folder holding the raw tables ``leads_raw``, ``learning_activity_raw`` and
``sales_raw`` as Parquet, and returns a lazy DataFrame (refresh jobs also write).
"""
