"""Jobs composed from the operators.

Each public function of ``metrics``, ``reporting``, ``cleaning``, ``layers``,
``quality`` and ``files`` takes ``(spark, base)``, reads the raw tables in
the folder ``base`` and returns a DataFrame.  ``ingest`` and ``loading``
bring export files into raw tables.  The ``*_sql`` modules state the same
results as DuckDB SQL over the raw tables, for testing.
"""
