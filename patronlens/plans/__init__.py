"""Multi-step jobs that write to a store: loads, table refreshes and full builds.

Each job accepts a ``store_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
