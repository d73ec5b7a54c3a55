"""Batch jobs for XML manuals, read from the ``xml_files`` table or a directory tree."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.operators import languages
from lanewatch.sources.tables import read_table
from lanewatch.sources.xml_tree import read_xml_tree


def language_audit(
    spark: SparkSession, data_dir: str, *, tree: bool = False
) -> DataFrame:
    """List the XML files that declare no language or can't be parsed.

    If ``tree`` is set, ``data_dir`` is read as a directory tree of XML files instead of tables.
    """
    return languages.audit_files(_read_files(spark, data_dir, tree))


def language_inventory(
    spark: SparkSession, data_dir: str, *, tree: bool = False
) -> DataFrame:
    """Count XML files by top-level directory and declared language."""
    return languages.summarize_languages(_read_files(spark, data_dir, tree))


def _read_files(spark: SparkSession, data_dir: str, tree: bool) -> DataFrame:
    return (
        read_xml_tree(spark, data_dir)
        if tree
        else read_table(spark, data_dir, "xml_files")
    )
