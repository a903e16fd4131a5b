"""Reading dropped files in the format that a project declares.

A project's configuration names a storage (local files or an object store)
and a file type (CSV, JSON or XML).  Storage is only a URI root, so the same
reader serves every store whose connector is on the classpath.  Rows come
back in one shape whatever the format: the source file and the record as a
column-name to text map, so projects with different columns and formats can
be united.  All parsing is built-in Spark SQL, in the task that holds a file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.operators.messages import with_fields
from moodlake.sources import csvtext

FILE_COLUMNS = ("project", "file_type", "path")

#: The element that holds one record of an XML file.
XML_ROW_TAG = "post"

_XML_FIELD = r"<([^\s<>/]+)\s*(?:/>|>([^<]*)</\1\s*>)"
_XML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def _csv_records(files: DataFrame) -> DataFrame:
    recs = csvtext.data_records(files, keep=FILE_COLUMNS)
    return recs.select(*FILE_COLUMNS, csvtext.record_map(F.col("header"), F.col("cells")).alias("record"),
                       F.lit(None).cast("string").alias("raw"))


def _json_records(files: DataFrame) -> DataFrame:
    text = F.regexp_replace("body", r"^\uFEFF", "")
    lines = files.select(*FILE_COLUMNS, F.explode(F.split(text, r"\r?\n")).alias("line"))
    parsed = with_fields(lines.withColumn("value", F.col("line").cast("binary"))).where(F.col("payload").rlike(r"\S"))
    return parsed.select(*FILE_COLUMNS, F.col("fields").alias("record"),
                         F.when(F.col("fields").isNull(), F.col("payload")).alias("raw"))


def _xml_text(value: Column) -> Column:
    """The text of an element without child elements; null when empty."""
    for entity, char in _XML_ENTITIES.items():
        value = F.replace(value, F.lit(entity), F.lit(char))
    return F.when(value != "", value)


def _xml_records(files: DataFrame, tag: str) -> DataFrame:
    pieces = F.split("body", f"<{tag}>")
    rows = files.select(*FILE_COLUMNS, F.explode(F.slice(pieces, F.lit(2), F.size(pieces))).alias("piece"))
    whole = F.col("piece").rlike(rf"\A\s*(?:{_XML_FIELD}\s*)*</{tag}>")
    fields = F.substring_index("piece", f"</{tag}>", 1)
    names = F.regexp_extract_all(fields, F.lit(_XML_FIELD), 1)
    values = F.transform(F.regexp_extract_all(fields, F.lit(_XML_FIELD), 2), _xml_text)
    return rows.select(*FILE_COLUMNS, F.when(whole, csvtext.record_map(names, values)).alias("record"),
                       F.when(~whole, F.concat(F.lit(f"<{tag}>"), F.col("piece"))).alias("raw"))


def declared_records(files: DataFrame, xml_row_tag: str = XML_ROW_TAG) -> DataFrame:
    """One row per record of ``files`` (``project, file_type, path, body``).

    Returns ``project, file_type, path, record, raw``.  Fields are matched by
    each file's own header or names and stay text as written, so ids keep
    leading zeros and all their digits.  JSON files hold one object per line.
    XML files hold one ``xml_row_tag`` element per record, without attributes,
    with a text element per field.  A record that can't be parsed has a null
    ``record`` and its text, up to the next one, in ``raw``.  A null file type
    means CSV; a file of another type is one such row, with its whole text.
    """
    kind = F.upper(F.coalesce("file_type", F.lit("CSV")))
    unread = files.where(~kind.isin("CSV", "JSON", "XML")).select(
        *FILE_COLUMNS, F.lit(None).cast("map<string, string>").alias("record"), F.col("body").alias("raw"))
    return (_csv_records(files.where(kind == "CSV"))
            .union(_json_records(files.where(kind == "JSON")))
            .union(_xml_records(files.where(kind == "XML"), xml_row_tag)).union(unread))


def read_declared(spark: SparkSession, uri: str, project: str, file_type: str | None) -> DataFrame:
    """The records of all files under ``uri``, on any store that Spark reads."""
    files = spark.read.option("wholetext", True).text(uri)
    return declared_records(files.select(
        F.lit(project).alias("project"), F.lit(file_type).cast("string").alias("file_type"),
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")))


def upload_uris(projects: DataFrame, roots: Mapping[str, str]) -> DataFrame:
    """(project, file_type, uri) for projects with an upload folder.

    ``roots`` maps a storage name (``files``, ``AWS``, ``GCP``) to a URI root;
    a null storage means ``files``.
    """
    root = F.create_map(*[x for k, v in roots.items() for x in (F.lit(k), F.lit(v.rstrip("/")))])
    storage = F.coalesce(F.col("storage"), F.lit("files"))
    return (projects.where(F.col("file_path").isNotNull())
            .select(F.col("name").alias("project"), "file_type",
                    F.concat_ws("/", root[storage], F.col("file_path")).alias("uri")))
