"""Common wordings of licence statements."""

from kibble.llm import license_scan

# Made up for this test, with the labels that must be found.
STATEMENTS = [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by-4.0"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported", "cc-by-nc-sa-3.0"),
    ("Photo: Creative  Commons Attribution-NoDerivs", "cc-by-nd"),
    ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa-4.0"),
    ("GNU GPL v3", "gpl-3"),
    ("The code is GPLv2.", "gpl-2"),
    ("licensed under the GPL", "gpl"),
    ("LGPL-2.1 or later", "lgpl-2.1"),
    ("Apache License v2.0", "apache-2.0"),
    ("Apache 2.0", "apache-2.0"),
    ("released under MIT", "mit"),
    ("You may not use this file except in compliance with the License.", "apache"),
    ("Altered source versions must be plainly marked as such", "zlib"),
    ("ein Haus mit Garten, simple examples, an apache helicopter", None),
]


def test_common_wordings_are_found(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(STATEMENTS)], "doc_id int, text string").coalesce(1)
    for r in license_scan.scan_licenses(docs).collect():
        found, expected = {d.label for d in r.detections if not d.suppressed}, STATEMENTS[r.doc_id][1]
        assert expected in found if expected else not found, (r.text, found)


def test_keywords_begin_a_word_of_what_their_rules_match(spark):
    """A rule whose text is plain words is found in that text."""
    plain = [r for r in license_scan.signature_rules() if all(c.isalnum() or c == " " for c in r.pattern)]
    docs = spark.createDataFrame([(i, r.pattern) for i, r in enumerate(plain)], "doc_id int, text string").coalesce(1)
    for r in license_scan.scan_licenses(docs).collect():
        assert plain[r.doc_id].label in {d.label for d in r.detections}, r.text
