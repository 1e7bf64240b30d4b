"""Runnable jobs: each function takes ``(spark, tables_dir)``, reads the tables it needs from
that folder and returns a DataFrame (writing tables or models where the job says so)."""
