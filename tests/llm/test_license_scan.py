import textwrap
import time

import pytest

from routewise.llm.license_scan import LICENCE_NOTICES, scan_licences
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_finds_every_notice_wherever_it_stands(spark):
    texts, expected = [], []
    for place in range(0, 60, 7):
        for name, notice in LICENCE_NOTICES:
            texts.append(f"{prose(place)} {notice} {prose(50, 3)}")
            expected.append((name, f"{name}:{place}:{place + len(notice.split())}"))
    found = {row.doc_id: row for row in scan_licences(documents(spark, texts)).collect()}
    for i, (name, span) in enumerate(expected):
        assert name in found[i].licences.split(",")
        first, end = map(int, span.split(":")[1:])
        spans = [s.split(":") for s in found[i].spans.split(",")]
        assert any(n == name and int(a) <= first and int(b) >= end for n, a, b in spans), (span, found[i].spans)


@pytest.mark.parametrize("mark", ["*", "#", "//"])
def test_finds_notices_wrapped_in_comments(spark, mark):
    texts = []
    for _, notice in LICENCE_NOTICES:
        lines = [prose(6), *textwrap.wrap(notice, 40, break_on_hyphens=False), prose(6, 3)]
        texts.append("\n".join(f"{mark} {line}" for line in lines))
    found = {row.doc_id: row for row in scan_licences(documents(spark, texts)).collect()}
    for i, (name, notice) in enumerate(LICENCE_NOTICES):
        words = len(notice.split()) + len(textwrap.wrap(notice, 40, break_on_hyphens=False)) - 1
        assert f"{name}:8:{8 + words}" in found[i].spans.split(","), (notice, found[i].spans)


def test_tells_licence_families_and_versions_apart(spark):
    texts = {
        "Copyright 2020 Somebody. All rights reserved.": "All-Rights-Reserved",
        "under the terms of the GNU General Public License, version 2.": "GPL-2.0",
        "under the terms of the GNU General Public License, version 3.": "GPL-3.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "LGPL-2.1",
        "licensed under the GNU Affero General Public License v3.0": "AGPL-3.0",
        "Licensed under the ISC license.": "ISC",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "// SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": "GPL-2.0",
        "# SPDX-License-Identifier: (mit OR Apache-2.0)": "Apache-2.0,MIT",
        "an SPDX-License-Identifier: line and all rights": "",
        **{notice: name for name, notice in LICENCE_NOTICES},
    }
    rows = sorted(scan_licences(documents(spark, [f"{prose(9)}\n{text} {prose(9, 3)}" for text in texts])).collect())
    assert [row.licences for row in rows] == list(texts.values())


def test_accepts_small_changes_only(spark):
    long_notice = LICENCE_NOTICES[3][1]
    changed = long_notice.replace("documentation", "other")
    half = " ".join(long_notice.split()[:10])
    rows = scan_licences(documents(spark, [prose(9) + " " + changed, half, "MIT License", long_notice.upper()])).collect()
    assert [row.licences for row in sorted(rows)] == ["MIT", "", "", "MIT"]


def test_very_many_spdx_lines(spark):
    # As in a bundle of source files; one line ends inside a word.
    text = "SPDX-License-Identifier: MIT;x\n" + "code // SPDX-License-Identifier: MIT\n" * 100_000
    started = time.monotonic()
    (row,) = scan_licences(documents(spark, [text])).collect()
    assert time.monotonic() - started < 60
    spans = row.spans.split(",")
    assert len(spans) == 100_001 and spans[0] == "MIT:0:2" and spans[-1] == "MIT:400000:400002"


def test_notice_in_a_very_long_text_and_odd_rows(spark):
    long_text = prose(65_530) + " " + LICENCE_NOTICES[4][1] + " " + prose(70_000)
    rows = sorted(scan_licences(documents(spark, [*ODD_TEXTS, long_text])).collect())
    assert [row.licences for row in rows] == [""] * len(ODD_TEXTS) + ["GPL-3.0"]
    assert rows[-1].spans == "GPL-3.0:65530:65542"
    assert scan_licences(documents(spark, [])).collect() == []
