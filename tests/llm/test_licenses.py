from __future__ import annotations

from pathlib import Path

import pytest

from bazaar.llm.license_texts import FULL_TEXTS, HEADERS, terms
from bazaar.llm.licenses import with_licenses

FOUND = {
    "Some text.\nReleased under the MIT License.": ["MIT"],
    "licensed under apache license 2.0\n\nmore": ["Apache-2.0"],
    "Copyright (c) 2020 A. Writer\n\n" + FULL_TEXTS["MIT"].replace("\n", "\r\n").upper(): ["MIT"],
    "© 1999 Someone\n" + FULL_TEXTS["ISC"].replace(" ", "  ").replace('"', "''"): ["ISC"],
    "# This work is licenced under CC-BY NC 4.0 #\n* Licence: GPL-3.0": ["CC-BY-NC-4.0", "GPL-3.0"],
    "#!/bin/sh\n# Copyright 2020 A. Writer\n#\n# " + FULL_TEXTS["Apache-2.0"].replace("\n", "\n# ") + "\nset -e\n": ["Apache-2.0"],
    "/* " + FULL_TEXTS["MIT"].replace("\n", "\n * ") + "*/\nint main() {}\n\nint x;": ["MIT"],
    "def f(): pass\n" + FULL_TEXTS["ISC"] + "def g(): pass": ["ISC"],
    FULL_TEXTS["MIT"][:-40]: [],
    "The MIT License is short.": [],
    "Universities:\nStanford\nMIT\nOxford\n\nISC\n\nUngte da.\nMit.": [],
    "SPDX-License-Identifier: MIT\nLicense: ISC\nGPL-3.0": ["GPL-3.0", "ISC", "MIT"],
    "Copyright law is old": [],
    "": [],
    " \n ": [],
    "x" * 200_000: [],
}


def test_texts_in_other_spellings(spark):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(FOUND)] + [(99, None), (None, "MIT")],
                                 "doc_id bigint, text string")
    rows = with_licenses(docs, "licenses").collect()
    assert len(rows) == len(FOUND) + 2
    for r in rows:
        assert r.licenses == (FOUND[r.text] if r.doc_id is not None and r.text is not None else []), r.text


@pytest.mark.parametrize("name", ["Apache-2.0", "BSD", "CC0-1.0", "GPL-2", "GPL-3", "LGPL-3", "MPL-2.0"])
def test_complete_texts_as_systems_ship_them(spark, name):
    file = Path("/usr/share/common-licenses", name)
    if not file.exists():
        pytest.skip("this system has no such file")
    text = file.read_text()
    docs = spark.createDataFrame([(1, text), (2, " ".join(text.split()))], "doc_id bigint, text string")
    found = {r.doc_id: r.licenses for r in with_licenses(docs, "licenses").collect()}
    license = {"BSD": "BSD-3-Clause", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0"}.get(name, name)
    assert found[1] == found[2] == [license]


def test_terms_and_headers_name_their_licence_only(spark):
    texts = terms() + [(license, f"// {text}.\nint x;") for license, own in HEADERS.items() for text in own]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id bigint, license string, text string")
    for r in with_licenses(docs, "licenses").collect():
        assert r.licenses == [r.license], r.text[:200]


def test_own_list_repeated_rows_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "ours", "a", "b"), (1, "ours", "a", "b"), (2, "theirs", None, None)],
                                 "doc_id bigint, text string, digest string, license string")
    known = spark.createDataFrame([("Own", "Ours!"), (None, "theirs"), ("Empty", None)], "license string, text string")
    rows = with_licenses(docs, "found", known).collect()
    assert sorted((r.doc_id, r.digest, r.found) for r in rows if r.doc_id == 1) == [(1, "a", ["Own"])] * 2
    assert [r.found for r in rows if r.doc_id == 2] == [[]]


def test_empty_tables(no_docs):
    assert with_licenses(no_docs, "licenses").collect() == []
