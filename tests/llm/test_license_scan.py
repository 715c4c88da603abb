import re

import pytest

from wattlens.llm.license_scan import TEMPLATES, bands_for, document_licenses, scan_licenses

FILLER = "the use of this and the software in the terms of a copy for any work to be "


def test_every_template_is_found_anywhere(spark):
    texts = [FILLER * (i % 7) * (i % 3) + f"pad{i} " * shift + text + ". " + FILLER * 3
             for i, (_, text) in enumerate(TEMPLATES) for shift in range(0, 40, 3)]
    expected = [name for name, _ in TEMPLATES for _ in range(0, 40, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = scan_licenses(docs, ["doc_id"]).orderBy("doc_id").collect()
    assert all(name in {x.license for x in r.licenses} for r, name in zip(found, expected, strict=True))


def test_edited_text_and_odd_rows(spark):
    mit = TEMPLATES[4][1]
    half = " ".join(mit.split()[:25])
    rows = [(1, None), (2, ""), (3, FILLER * 500), (4, mit.replace("merge", "join").upper()), (5, half), (6, f"{mit} x {mit}"),
            (6, f"{mit} x {mit}"), (None, "Released under the MIT License " * 3000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licenses string")
    found = sorted((r.doc_id or 0, {x.license for x in r.licenses}) for r in scan_licenses(docs, ["doc_id"]).collect())
    assert found == [(0, {"MIT"}), (1, set()), (2, set()), (3, set()), (4, {"MIT"}), (5, set()), (6, {"MIT"}), (6, {"MIT"})]
    assert scan_licenses(docs.limit(0), ["doc_id"]).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(docs, ["doc_id"], [("X", "?!")])


def test_short_notices(spark):
    texts = ["Copyright 2020 Someone. All rights reserved.", "ALL RIGHTS RESERVED", "all rights are reserved", "rights reserved",
             "All rights reserved. Released under the MIT License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[(x.license, x.start, x.end) for x in r.licenses] for r in scan_licenses(docs, ["doc_id"]).orderBy("doc_id").collect()]
    notice = "LicenseRef-All-Rights-Reserved"
    assert found == [[(notice, 3, 6)], [(notice, 0, 3)], [], [], [(notice, 0, 3), ("MIT", 3, 8)]]
    own = scan_licenses(docs, ["doc_id"], [("X", "reserved"), ("Y", "rights reserved")]).orderBy("doc_id").collect()
    assert [{x.license for x in r.licenses} for r in own] == [{"X", "Y"}, {"X", "Y"}, {"X"}, {"X", "Y"}, {"X", "Y"}]


def test_bands_hold_the_promised_miss():
    for similarity in (0.1, 0.19, 0.5):
        assert (1 - similarity**2) ** bands_for(similarity, 2, 1e-4) <= 1e-4


def test_job_on_documents(spark, sf_dir):
    patterns = {"Apache-2.0": "under the Apache License", "MIT": "under the MIT License", "GPL-3.0": "GNU General Public License, version 3",
                "CC-BY-NC-4.0": "under CC BY-NC 4.0", "LicenseRef-All-Rights-Reserved": "All rights reserved"}
    texts = dict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect())
    found = document_licenses(spark, sf_dir).collect()
    assert len(found) == len(texts) and any(r.license_ids for r in found)
    for r in found:
        assert r.license_ids == sorted(k for k, p in patterns.items() if re.search(p, texts[r.doc_id]))
