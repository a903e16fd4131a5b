"""CSV files held as text, parsed with Spark SQL expressions.

An upload row carries a whole file in ``body``.  Records are cut with one
regular expression that understands quoting (commas, line breaks and
doubled quotes inside quotes; LF or CRLF endings; optional final line
break), then each record is cut into cells.  A leading byte-order mark is
dropped and blank lines are skipped.  All work stays in the JVM and runs
in the task that holds the file: a file is the unit of parallelism, as it
is for Spark's own multi-line CSV reader.

Cells are the text exactly as written with the quotes removed and doubled
quotes undone; an empty cell, quoted or not, is null.  A blank header is
named ``_c<position>`` (0-based), as Spark's reader names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quoted field: possessive loops keep long quoted texts from recursing.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_IN_FILE = rf'(?:{_QUOTED}|[^,\r\n]*)'
RECORD_PATTERN = rf'({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*)(?:\r\n|\n|\r|$)'
CELL_PATTERN = rf',({_QUOTED}(?=,|$)|[^,]*)'

# Type names reported by inference, narrowest first.
INT, BIGINT, DOUBLE, BOOLEAN, STRING = "int", "bigint", "double", "boolean", "string"
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def records(body: Column) -> Column:
    """Raw record texts of a file, header first; blank lines dropped."""
    text = F.regexp_replace(body, r"^\uFEFF", "")
    recs = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    return F.filter(recs, lambda r: r != "")


def unquote(cell: Column) -> Column:
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.regexp_replace(F.substring(cell, F.lit(2), F.length(cell) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(cell)
    return F.when(value != "", value)


def cells(record: Column) -> Column:
    """Cell values of one record text (null for empty cells)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), 1)
    return F.transform(raw, unquote)


def header_names(record: Column) -> Column:
    """Header names, a blank one named ``_c<i>``."""
    return F.transform(cells(record),
                       lambda name, i: F.coalesce(name, F.concat(F.lit("_c"), i.cast("string"))))


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed once for each row, however often they are used.

    They stand behind a generator, through which the optimizer doesn't copy an
    expression into each of its uses.
    """
    return rows.select("*", F.inline(F.array(F.struct(*(value.alias(name) for name, value in columns.items())))))


def parse_files(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds ``header`` (array, null for empty files) and ``data`` (data record texts)."""
    recs = F.col("__recs")
    header = F.when(F.size(recs) > 0, header_names(F.get(recs, 0)))
    data = F.when(F.size(recs) > 1, F.slice(recs, 2, F.size(recs) - 1)).otherwise(F.array().cast("array<string>"))
    return computed_once(computed_once(files, __recs=records(F.col(body_col))), header=header, data=data).drop("__recs")


def data_records(files: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per data record: ``keep`` columns, ``header``, ``record`` (1-based), ``cells``."""
    rows = parse_files(files, body_col).select(*keep, "header", F.posexplode("data").alias("__i", "__rec"))
    return computed_once(rows, cells=cells(F.col("__rec"))).select(
        *keep, "header", (F.col("__i") + 1).cast("int").alias("record"), "cells")


def cell(name: Column | str, header: str = "header", values: str = "cells") -> Column:
    """The cell under the first header column called ``name``; null when absent."""
    name = F.lit(name) if isinstance(name, str) else name
    pos = F.array_position(F.col(header), name)
    return F.when(pos > 0, F.get(F.col(values), (pos - 1).cast("int")))


def record_map(header: Column, values: Column) -> Column:
    """Column name -> cell text for one record; the first of repeated names wins."""
    pairs = F.transform(header, lambda name, i: F.struct(name.alias("k"), F.get(values, i).alias("v")))
    firsts = F.filter(pairs, lambda p, i: F.array_position(header, p["k"]) == i + 1)
    return F.map_from_entries(firsts)


def cell_type(value: Column) -> Column:
    """Narrowest type of one non-null cell, taken exactly as written."""
    integer = value.rlike(_INTEGER)
    return (F.when(integer & value.try_cast("int").isNotNull(), F.lit(INT))
             .when(integer & value.try_cast("bigint").isNotNull(), F.lit(BIGINT))
             .when(value.rlike(_DECIMAL), F.lit(DOUBLE))
             .when(F.lower(value).isin("true", "false"), F.lit(BOOLEAN))
             .otherwise(F.lit(STRING)))


def merged_type(types: Column) -> Column:
    """Narrowest type holding every cell type of an array (string when empty)."""
    def only(*allowed):
        return F.forall(types, lambda t: t.isin(*allowed))
    return (F.when(F.size(types) == 0, F.lit(STRING))
             .when(only(INT), F.lit(INT))
             .when(only(INT, BIGINT), F.lit(BIGINT))
             .when(only(INT, BIGINT, DOUBLE), F.lit(DOUBLE))
             .when(only(BOOLEAN), F.lit(BOOLEAN))
             .otherwise(F.lit(STRING)))
