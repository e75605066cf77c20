"""Reading data: raw-table folders, export files and the export-file catalog.

``tables`` (raw tables of a folder), ``files`` (CSV and Parquet exports),
``xlsx`` (workbooks decoded on the executors), ``catalog`` (routing, headers
and drift from the file listing) and ``conform`` (names, types, missing
values).
"""
