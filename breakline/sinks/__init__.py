"""Writing data: the layered warehouse and file exports.

``warehouse`` (append, day replacement, full refresh, replacement of catalog
tables), ``files`` (Parquet and CSV exports, xlsx per group), ``xlsx`` (the
workbook encoder) and ``convert`` (file-format conversion beside the source).
"""
