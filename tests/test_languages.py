"""Tests for the language audit. The sample documents, including malformed ones, are synthetic."""

import pytest

from lanewatch.jobs import manuals
from lanewatch.operators.languages import extract_declared_language
from tests.support import write_data_dir, run_duckdb_query, to_sorted_rows


@pytest.mark.parametrize(
    "document, language",
    [
        ('<r><a name="Language">en</a></r>', "en"),
        ('<r><a name="Language">en</a><Product language="de"/></r>', "de"),
        ('<Product name="Language" language="fr">en</Product>', "fr"),
        ('<Product language=""/>', ""),
        ('<Product language="de"><a name="Language"/></Product>', None),
        ("<r/>", None),
        ('<a name="Language">e<!-- x --><![CDATA[n]]>&#33;<b>x</b>y</a>', "en!"),
        ('<a name="Language"><b>x</b>y</a>', None),
        ('<a name="Language"> </a>', " "),
        ('<Product xmlns="urn:x" language="de"/>', None),
        ('<a xmlns="urn:x" name="Language">en</a>', "en"),
        ('<product Language="de"><a name="language">en</a></product>', None),
        (
            '<?xml version="1.0" encoding="ISO-8859-1"?><Product language="日本語"/>',
            "日本語",
        ),
    ],
)
def test_extracts_last_declared_language(document, language):
    assert extract_declared_language(document) == language


def test_each_file_appears_in_either_audit_or_inventory(spark, tmp_path):
    secret_file = tmp_path / "outside.txt"
    secret_file.write_text("leaked")
    xxe_document = f'<!DOCTYPE a [<!ENTITY e SYSTEM "{secret_file.as_uri()}">]><a name="Language">x&e;</a>'
    files = [
        (1, "top.xml", '<Product language=""/>'),
        (2, "a/b/1.xml", '<Product language="en"/>'),
        (3, "a/2.xml", '<Product language="en"/>'),
        (4, "a/3.xml", "<r/>"),
        (5, "a/4.xml", "<r/><r/>"),
        (6, "b/5.xml", None),
        (7, "b/6.xml", ""),
        (8, "b/7.xml", xxe_document),
    ]
    data_dir = write_data_dir(tmp_path / "data", xml_files=files)
    assert to_sorted_rows(
        manuals.language_audit(spark, data_dir), "doc_id", "status"
    ) == [
        (4, "no_language"),
        *((doc_id, "malformed") for doc_id in (5, 6, 7)),
    ]
    assert to_sorted_rows(manuals.language_inventory(spark, data_dir)) == [
        ("", "", 1, 1),
        ("a", "en", 2, 0.5),
        ("b", "x", 1, 1 / 3),
    ]


def test_audit_of_recorded_manuals_matches_xpath(spark, recorded):
    audit_df = manuals.language_audit(spark, recorded)
    malformed_ids = [
        row.doc_id for row in audit_df.filter("status = 'malformed'").collect()
    ]
    valid_files = run_duckdb_query(
        recorded, f"FROM xml_files WHERE doc_id NOT IN {tuple(malformed_ids)}"
    )
    language_xpath = '(//*[@name="Language"] | //Product[@language])[last()]'
    # Spark's XPath ignores namespaces, so rename namespaced Product elements to avoid matching them.
    xml_expr = "if(contains(xml_text, 'xmlns='), replace(xml_text, 'Product', 'Other'), xml_text)"
    expected_df = spark.createDataFrame(valid_files).filter(
        f"""NOT xpath_boolean({xml_expr}, '{language_xpath}/self::Product/@language')
            AND NOT xpath_boolean({xml_expr}, '{language_xpath}/text()[not(preceding-sibling::*)]')"""
    )
    assert to_sorted_rows(
        audit_df.filter("status = 'no_language'"), "doc_id"
    ) == to_sorted_rows(expected_df, "doc_id")
    inventory_count = sum(
        row.files for row in manuals.language_inventory(spark, recorded).collect()
    )
    assert inventory_count + audit_df.count() == valid_files.num_rows + len(
        malformed_ids
    )


def test_directory_input_handles_special_names_encodings_and_empty_files(
    spark, tmp_path
):
    root = tmp_path / "old manuals"
    contents = {
        "top.xml": b"<r/>",
        "_drafts/x.xml": b"<r/>",
        ".h/y.xml": b"<r/>",
        "a/_index.xml": b"<r/>",
        "a b+c/deep/é%20.xml": b"<r>",
        "a b+c/empty.xml": b"",
        "a b+c/wide.xml": '<Product language="日本語"/>'.encode("utf-16"),
        "a b+c/odd.xml": b'<?xml version="1.0" encoding="no-such"?><r/>',
    }
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    assert to_sorted_rows(
        manuals.language_audit(spark, str(root), tree=True), "file_path", "status"
    ) == [
        (".h/y.xml", "no_language"),
        ("_drafts/x.xml", "no_language"),
        ("a b+c/deep/é%20.xml", "malformed"),
        ("a b+c/empty.xml", "malformed"),
        ("a b+c/odd.xml", "malformed"),
        ("a/_index.xml", "no_language"),
        ("top.xml", "no_language"),
    ]
    inventory_df = manuals.language_inventory(spark, str(root), tree=True)
    assert to_sorted_rows(inventory_df) == [("a b+c", "日本語", 1, 0.25)]
