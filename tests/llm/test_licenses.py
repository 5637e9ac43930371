import textwrap

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.licenses import license_scan, scan_licenses

# These notices are abridged from the public license texts. The copyright holders are fictional.
BSD = """Copyright (c) 2001 A Made-Up Owner. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.
"""
ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written permission.
"""
SHORT_ENDORSEMENT = (
    "3. No name may be used to endorse or promote products derived from this software."
)
MIT_PERMISSION = """Permission is hereby granted, free of charge, to any person
obtaining a copy of this software (the "Software"), to deal in it, subject to the following conditions:

"""
MIT_NOTICE = "The above copyright notice and this permission notice shall be\nincluded in all copies of the Software. "
GNU = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU {}General Public License as published by the Free Software Foundation; either
version {} of the License, or (at your option) any later version."""

CASES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (textwrap.indent(BSD + ENDORSEMENT, " * ", bool), ["BSD-3-Clause"], "permissive"),
    (ENDORSEMENT + BSD, ["BSD-2-Clause"], "permissive"),
    (textwrap.indent(MIT_PERMISSION + MIT_NOTICE, "# ", bool), ["MIT"], "permissive"),
    (MIT_NOTICE + MIT_PERMISSION, ["Unknown"], "unknown"),
    (
        MIT_PERMISSION + "You must also send us a postcard. " + MIT_NOTICE,
        ["Unknown"],
        "unknown",
    ),
    (GNU.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "copyleft"),
    (GNU.format("Affero ", 3), ["AGPL-3.0-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Distributed under the GPL.", ["GPL"], "copyleft"),
    ("released under GPLv2", ["GPL-2.0-only"], "copyleft"),
    (
        "// SPDX-License-Identifier: GPL-3.0-or-later\nint x;",
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"], "permissive"),
    (
        'LICENCED UNDER THE APACHE LICENCE,\nVERSION 2.0 (the "Licence");',
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "no full stop\nLicensed under CC BY-NC 4.0.\nmore",
        ["CC-BY-NC-4.0"],
        "restricted",
    ),
    (
        "It is licensed under a Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "This work is dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    (
        "© 2020 A Made-Up Owner. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "Released under MIT. So much for code. All rights reserved.",
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    ("Licensed under the Made-Up Shop Licence.", ["Unknown"], "unknown"),
    ("This file is not licensed under the MIT License.", [], "none"),
    (
        "The MIT License is shorter than the GPL. My driving licence is under the mit.",
        [],
        "none",
    ),
    (
        "This file is placed in the public\n * domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    ("Released\nunder MIT.", ["MIT"], "permissive"),
    ("Provided under MIT terms.", ["MIT"], "permissive"),
    ("This code is covered by MPL 2.0.", ["MPL-2.0"], "copyleft"),
    ("Use is governed by CC\n# BY 4.0.", ["CC-BY-4.0"], "permissive"),
    ("It is subject to the terms of EPL 2.0.", ["EPL-2.0"], "copyleft"),
    (BSD + SHORT_ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (
        MIT_PERMISSION + "You must keep it under your hat. " + MIT_NOTICE,
        ["Unknown"],
        "unknown",
    ),
    (
        MIT_PERMISSION + "Some call it public\ndomain. " + MIT_NOTICE,
        ["MIT"],
        "permissive",
    ),
    (
        "Plain words go here. " * 20_000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def findings(spark) -> dict:
    docs_df = create_documents_df(spark, enumerate(text for text, *_ in CASES))
    return dict(docs_df.select("doc_id", scan_licenses("text")).collect())


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licenses_and_category(findings, case):
    assert (findings[case].licenses, findings[case].category) == CASES[case][1:]


def test_finding_includes_matched_sentence_ids(findings):
    assert findings[0].sentence_ids == [
        "Copyright",
        "AllRights",
        "BsdPermission",
        "BsdSource",
        "BsdBinary",
    ]


def test_keyword_prefilter_does_not_change_findings(spark, monkeypatch):
    texts = [text for text, *_ in CASES if text and len(text) < 2000]
    verbs = "Licensed Licenced Released Distributed Published Available Provided Offered Used".split()
    texts += [f"{verb} under ISC." for verb in [*verbs, "Modify it"]]
    texts += [text.replace(" ", "\n * ") for text in texts]
    docs_df = create_documents_df(spark, enumerate(texts))
    prefiltered_findings = dict(
        docs_df.select("doc_id", scan_licenses("text")).collect()
    )
    monkeypatch.setattr("tillhouse.llm.licenses.CUES", ("",))
    assert (
        dict(docs_df.select("doc_id", scan_licenses("text")).collect())
        == prefiltered_findings
    )


def test_sample_scan_flags_exactly_the_documents_with_license_notices(
    spark, sample_dir, sample_texts
):
    expected_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if "ed under " in text or "rights reserved" in text
    }
    assert (
        expected_ids
        and {
            row.doc_id
            for row in license_scan(spark, sample_dir).collect()
            if row.license
        }
        == expected_ids
    )


def test_license_scan_preserves_row_count(spark, corpus):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(None, "All rights reserved."), (1, None), (1, None)]
        )
    )
    assert license_scan(spark, corpus(documents=docs_df)).count() == 3
    assert license_scan(spark, corpus(documents=docs_df.limit(0))).collect() == []
