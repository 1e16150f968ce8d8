"""End-to-end jobs over a folder of tables.

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
also persist tables write them into a fresh run folder (see ``tessera.session``).
"""
