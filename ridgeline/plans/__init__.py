"""Named jobs over the domain tables.

Each public function takes ``(spark, root)``, where ``root`` is the folder holding the
``<table>.parquet`` files, and returns a DataFrame. Constants whose name ends in
``_SQL`` are SQL statements (DuckDB dialect, over views named after the tables) that
state the same result declaratively; the tests compare the two.
"""
