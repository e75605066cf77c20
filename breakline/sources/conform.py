"""Conforming a loaded file to a stored table: names, types, missing values.

* :func:`sanitize_columns` renames columns to storable names.
* :func:`stored_type` maps a file's (Arrow) column type to the stored type,
  and :func:`conform_types` applies the mapping to a DataFrame.
* :func:`normalize_missing` turns float NaN into null.
* :func:`check_drift` rejects a file whose columns differ from the table's.
* :func:`nested_to_json` encodes nested columns for stores without them.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breakline.functions import nested_json, sanitize_name
from breakline.sources.paths import arrow_location


class SchemaDriftError(ValueError):
    """A file's columns differ from its target table's columns."""

    def __init__(self, name: str, missing: Sequence[str], extra: Sequence[str]):
        self.missing, self.extra = sorted(missing), sorted(extra)
        super().__init__(f"{name}: columns drift from the table; missing {self.missing}, extra {self.extra}")


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`sanitize_name`; empty or repeated names fail."""
    names = [sanitize_name(c) for c in df.columns]
    bad = [c for c, n in zip(df.columns, names) if n is None]
    if bad:
        raise ValueError(f"columns with empty names: {bad}")
    if len(set(names)) != len(names):
        raise ValueError(f"columns collide after sanitizing: {names}")
    return df.toDF(*names)


def check_drift(name: str, columns: Sequence[str], table_columns: Sequence[str]) -> None:
    """Raise :class:`SchemaDriftError` unless both column sets are equal."""
    have, want = set(columns), set(table_columns)
    if have != want:
        raise SchemaDriftError(name, sorted(want - have), sorted(have - want))


def stored_type(t: pa.DataType) -> T.DataType:
    """The stored column type of an Arrow type.

    Small and unsigned integers widen to the next signed type that holds
    every value (uint64 to decimal(20,0)); floats, booleans, text, bytes,
    dates, timestamps and decimals keep their kind; lists, maps and structs
    stay nested; any other type is stored as text.
    """
    if pa.types.is_int8(t) or pa.types.is_int16(t) or pa.types.is_uint8(t):
        return T.ShortType()
    if pa.types.is_int32(t) or pa.types.is_uint16(t):
        return T.IntegerType()
    if pa.types.is_int64(t) or pa.types.is_uint32(t):
        return T.LongType()
    if pa.types.is_uint64(t):
        return T.DecimalType(20, 0)
    if pa.types.is_float32(t):
        return T.FloatType()
    if pa.types.is_float64(t):
        return T.DoubleType()
    if pa.types.is_boolean(t):
        return T.BooleanType()
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return T.StringType()
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return T.BinaryType()
    if pa.types.is_date(t):
        return T.DateType()
    if pa.types.is_timestamp(t):
        return T.TimestampType() if t.tz else T.TimestampNTZType()
    if pa.types.is_decimal(t):
        return T.DecimalType(t.precision, t.scale)
    if pa.types.is_list(t) or pa.types.is_large_list(t):
        return T.ArrayType(stored_type(t.value_type))
    if pa.types.is_map(t):
        return T.MapType(stored_type(t.key_type), stored_type(t.item_type))
    if pa.types.is_struct(t):
        return T.StructType([T.StructField(f.name, stored_type(f.type)) for f in t])
    return T.StringType()


def type_mapping(schema: pa.Schema) -> list[tuple[str, str, str]]:
    """(column, source type, stored type) for every column of a file schema."""
    return [(f.name, str(f.type), stored_type(f.type).simpleString()) for f in schema]


def conform_types(df: DataFrame, schema: pa.Schema) -> DataFrame:
    """Cast each column of ``df`` (read from a file of ``schema``) to its stored type."""
    target = {f.name: stored_type(f.type) for f in schema}
    return df.select(
        *[
            (F.col(f"`{c}`").cast(target[c]) if c in target else F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ]
    )


def exact_cast(c: Column, have: T.DataType, want: T.DataType) -> Column:
    """``c`` as ``want``; fails where a number would change, as 12.5 to 12.

    Numbers in text may be written with a fraction of zero ('12.0').
    """
    if isinstance(have, T.StringType) and isinstance(want, T.IntegralType):
        have = T.DecimalType(38, 10)
        c = c.cast(have)
    cast = c.cast(want)
    if not (isinstance(have, T.NumericType) and isinstance(want, T.NumericType)):
        return cast
    if isinstance(have, T.IntegralType) == isinstance(want, T.IntegralType):
        return cast
    changed = F.raise_error(F.concat(F.lit(f"not exact as {want.simpleString()}: "), c.cast("string")))
    return F.when(cast.cast(have) != c, changed).otherwise(cast)


def normalize_missing(df: DataFrame) -> DataFrame:
    """Float NaN becomes null; other columns (and text 'NaN') are unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def nested_to_json(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, null fields kept."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = nested_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def file_schema(path: str) -> pa.Schema:
    """Arrow schema of a Parquet file, or of the first Parquet file in a folder.

    Only the file footer is read.
    """
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    fs, root = arrow_location(path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.Directory:
        entries = fs.get_file_info(pafs.FileSelector(root))
        files = sorted(e.path for e in entries if e.is_file and e.path.endswith(".parquet"))
        if not files:
            raise FileNotFoundError(f"no Parquet file in {path}")
        root = files[0]
    with fs.open_input_file(root) as f:
        return pq.read_schema(f)


def file_schemas(paths: Sequence[str]) -> list[pa.Schema]:
    """:func:`file_schema` of every path, many footers at a time.

    Files with equal columns share one schema, so memory grows with the number of
    different schemas, not of files.
    """
    known: dict[pa.Schema, pa.Schema] = {}
    with ThreadPoolExecutor(max_workers=32) as pool:
        schemas = pool.map(file_schema, paths)
        return [known.setdefault(schema, schema) for schema in schemas]
