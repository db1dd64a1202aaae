"""Runnable jobs: each reads a data folder, composes operators and returns a DataFrame.

Every ``run_*`` function takes ``(spark, data_dir, **parameters)``; parameters default
to the production values (idle threshold 180 minutes, 5-minute windows, 25 expected
expense rows a day, and so on).
"""
