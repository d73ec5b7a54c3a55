"""Extract and summarize the languages declared in XML manuals."""

from collections.abc import Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def extract_declared_language(document: str | bytes) -> str | None:
    """Return the last language declared in an XML document; raise if it isn't well-formed.

    The language comes from the ``language`` attribute of a ``Product`` element, or otherwise from
    the leading text of an element with ``name="Language"``; empty text yields ``None``. External
    entities and DTDs are never loaded and are treated as empty.
    """
    for element in reversed(list(_parse_xml(document).iter())):
        if element.tag == "Product" and element.get("language") is not None:
            return element.get("language")
        if element.get("name") == "Language":
            return element.text or None
    return None


def _parse_xml(document: str | bytes) -> Element:
    builder = TreeBuilder()
    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.ExternalEntityRefHandler = lambda *_: True
    parser.Parse(document, True)
    return builder.close()


def with_language(files: DataFrame) -> DataFrame:
    """Replace the ``xml_text`` column (string or binary) with ``well_formed`` and ``language``.

    Spark's ``xpath`` fails the whole job on one malformed file, so parsing happens in Python.
    """

    def try_extract_language(document: str | bytes | None) -> tuple[bool, str | None]:
        try:
            return True, extract_declared_language(document or "")
        except (expat.ExpatError, LookupError, ValueError):
            return False, None

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                try_extract_language(document.as_py()) for document in batch["xml_text"]
            ]
            yield (
                batch.drop_columns("xml_text")
                .append_column(
                    "well_formed", pa.array([ok for ok, _ in results], pa.bool_())
                )
                .append_column(
                    "language", pa.array([lang for _, lang in results], pa.string())
                )
            )

    schema = (
        f"{files.drop('xml_text').schema.toDDL()}, well_formed boolean, language string"
    )
    return files.mapInArrow(parse_batches, schema)


def audit_files(files: DataFrame) -> DataFrame:
    """Return the files without a language, with status ``malformed`` or ``no_language``."""
    return (
        with_language(files)
        .filter("language IS NULL")
        .selectExpr(
            "doc_id",
            "file_path",
            "if(well_formed, 'no_language', 'malformed') AS status",
        )
    )


def summarize_languages(files: DataFrame) -> DataFrame:
    """Count files by top-level folder and language, with their share of all files in the folder."""
    folder_expr = (
        "if(contains(file_path, '/'), substring_index(file_path, '/', 1), '') AS folder"
    )
    return (
        with_language(files.selectExpr(folder_expr, "xml_text"))
        .groupBy("folder", "language")
        .agg(count("*").alias("files"))
        .withColumn(
            "share", col("files") / F.sum("files").over(Window.partitionBy("folder"))
        )
        .filter("language IS NOT NULL")
    )
