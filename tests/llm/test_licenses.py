from collections import Counter
from pathlib import Path

import pytest
import regex

from casemill.llm import licenses
from casemill.llm.license_rules import (
    NEGATION,
    LEGAL_WORDING,
    RULES,
    SENTENCES,
    STATEMENTS,
    TERMS,
)
from casemill.llm.licenses import DENIED, GAP, UNKNOWN, scan_licenses
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    make_prose,
)

# Abridged license notices with fictitious copyright holders.
BSD = """/* Copyright (c) 1999 Example Corp.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary
 *    form must reproduce the above copyright notice.
"""
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software name us.\n"
BSD_ENDORSEMENT_CLAUSE = " * Our name may not be used to endorse or promote products derived from this software.\n"
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy. "
MIT_NOTICE = (
    "The copyright notice and this permission notice shall be included in all copies. "
)
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU {}General Public License as published by the Free Software Foundation; either version {} of
the License, or (at your option) any later version."""
ZLIB = """Permission is granted to anyone to use this software for any purpose, subject to these:
1. The origin of this software must not be misrepresented.
2. Altered source versions must be plainly marked as such, and must not be misrepresented.
"""
ZLIB_NOTICE = (
    "3. This notice may not be removed or altered from any source distribution."
)
BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a
copy. The copyright notices in the Software and this entire statement must be included."""
ALL_RIGHTS_RESERVED = "Copyright 2009 The Example Authors. All rights reserved.\n"
GPL_HEADER = """
      GNU GENERAL PUBLIC LICENSE
      Version 3, 29 June 2007

 Copyright (C) 2007 Example Foundation, Inc. <https://example.org/>
 Everyone is permitted to copy and distribute verbatim copies of this license document.
"""
GPL_BODY = """You may combine it with a work licensed under the GNU Affero General Public License.

END OF TERMS AND CONDITIONS

How to Apply These Terms to Your New Programs

Attach the following notices.
"""

NOTICES = {
    BSD: (("BSD-2-Clause",), "permissive"),
    BSD + BSD_ENDORSEMENT_CLAUSE: (("BSD-3-Clause",), "permissive"),
    BSD
    + BSD_ADVERTISING_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (("BSD-4-Clause",), "permissive"),
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: (("MIT",), "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER: (("MIT-0",), "permissive"),
    MIT_NOTICE + MIT_GRANT: ((), "unknown"),
    GNU.format("", "2"): (("GPL-2.0-or-later",), "copyleft"),
    GNU.format("Lesser ", "2.1"): (("LGPL-2.1-or-later",), "copyleft"),
    GNU.format("Affero ", "3"): (("AGPL-3.0-or-later",), "copyleft"),
    "Licensed under the GNU General Public License, version 3.": (
        ("GPL-3.0-only",),
        "copyleft",
    ),
    "Distributed under GPLv2+": (("GPL-2.0-or-later",), "copyleft"),
    "Released under the GPL.": (("GPL",), "copyleft"),
    "Licensed under the Apache License, Version 2.0.": (("Apache-2.0",), "permissive"),
    "© 2020 Ex. All Rights Reserved. Licensed under Apache v2": (
        ("Apache-2.0",),
        "permissive",
    ),
    "RELEASED UNDER THE MIT LICENCE!": (("MIT",), "permissive"),
    "// SPDX-License-Identifier: BSD-3-Clause": (("BSD-3-Clause",), "permissive"),
    "Licensed under Apache 2.0 or MIT, as you wish.": (
        ("Apache-2.0", "MIT"),
        "permissive",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ("MPL-2.0",),
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (("CC-BY-NC-4.0",), "restricted"),
    "License: CC BY 3.0": (("CC-BY-3.0",), "permissive"),
    "Available under Creative Commons Attribution-ShareAlike terms": (
        ("CC-BY-SA",),
        "copyleft",
    ),
    "Released under CC0. Images licensed under CC-BY-NC-ND-2.0.": (
        ("CC0-1.0", "CC-BY-NC-ND-2.0"),
        "restricted",
    ),
    ZLIB + ZLIB_NOTICE: (("Zlib",), "permissive"),
    ZLIB: ((), "unknown"),
    BOOST: (("BSL-1.0",), "permissive"),
    "Distributed under the Boost Software License, Version 1.0.": (
        ("BSL-1.0",),
        "permissive",
    ),
    "SPDX-License-Identifier: CDDL-1.1": (("CDDL-1.1",), "copyleft"),
    "Licensed under the European Union Public Licence (EUPL) v1.2.": (
        ("EUPL-1.2",),
        "copyleft",
    ),
    "This data is made available under the Open Database License.": (
        ("ODbL",),
        "copyleft",
    ),
    "It is licensed under the SIL Open Font License, Version 1.1.": (
        ("OFL-1.1",),
        "copyleft",
    ),
    "Released under the Artistic License 2.0.": (("Artistic-2.0",), "copyleft"),
    "Released under the artistic direction of a friend.": ((), "none"),
    "Licensed under the Server Side Public License, version 1.": (
        ("SSPL-1.0",),
        "restricted",
    ),
    "Its use is governed by the Business Source License 1.1.": (
        ("BUSL-1.1",),
        "restricted",
    ),
    "Released under the Unlicense.": (("Unlicense",), "public-domain"),
    ALL_RIGHTS_RESERVED
    + "Its use is governed by a BSD-style license.": (("BSD",), "permissive"),
    ALL_RIGHTS_RESERVED * 2 + GNU.format("", "3"): (("GPL-3.0-or-later",), "copyleft"),
    f"Code licensed under the new BSD license. Images: {ALL_RIGHTS_RESERVED}": (
        ("BSD-3-Clause", "LicenseRef-All-Rights-Reserved"),
        "proprietary",
    ),
    "All rights reserved.": (("LicenseRef-All-Rights-Reserved",), "proprietary"),
    "This text is in the public domain.": (
        ("LicenseRef-Public-Domain",),
        "public-domain",
    ),
    "This file is not licensed under the MIT License.": ((), "unknown"),
    "Licensed under the Example Corp agreement.": ((), "unknown"),
    "At MIT they work under pressure, and the Apache helicopter needs a licence.": (
        (),
        "none",
    ),
    f"{ALL_RIGHTS_RESERVED}Do not copy this. {make_prose(3, 8000)}Icons are licensed under the MIT License.": (
        ("LicenseRef-All-Rights-Reserved", "MIT"),
        "proprietary",
    ),
    "This file isn't licensed under the MIT License.": ((), "unknown"),
    "This file is not\nlicensed under the MIT License.": ((), "unknown"),
    "No part of this book is released under CC BY 4.0.": ((), "unknown"),
    "None of this text is in the public domain.": ((), "unknown"),
    "It's never released under CC0. Icons are licensed under MIT.": (
        ("MIT",),
        "unknown",
    ),
    "a line that has no stop\nReleased under the MIT License.": (
        ("MIT",),
        "permissive",
    ),
    "# SPDX-License-Identifier: MIT\nimport os": (("MIT",), "permissive"),
    "Name: example\nLicense: ISC\nAuthor: nobody": (("ISC",), "permissive"),
    "Licensed under CC Attribution-No Derivatives 4.0": (
        ("CC-BY-ND-4.0",),
        "restricted",
    ),
    "Is it released under the MIT License?": ((), "unknown"),
    "Unless otherwise noted, all is licensed under CC BY 4.0.": (
        ("CC-BY-4.0",),
        "permissive",
    ),
    "The code is released under the MIT License, and the text under CC BY-NC 4.0.": (
        ("MIT", "CC-BY-NC-4.0"),
        "restricted",
    ),
    "The study was published under the supervision of a professor at MIT.": (
        (),
        "none",
    ),
    "The land was governed by the Apache until 1886.": ((), "none"),
    "The patent was licensed under the MIT agreement of 1990.": ((), "unknown"),
    "The minister said that the facts are in the public domain.": ((), "none"),
    BSD
    + " * Neither Example Inc. nor"
    + BSD_ENDORSEMENT_CLAUSE: (("BSD-3-Clause",), "permissive"),
    GPL_HEADER: (("GPL-3.0-only",), "copyleft"),
    GPL_HEADER + GPL_BODY + GNU.format("", "3"): (("GPL-3.0-only",), "copyleft"),
    GPL_HEADER
    + "Images: all rights reserved. END OF TERMS AND CONDITIONS": (
        ("GPL-3.0-only", "LicenseRef-All-Rights-Reserved"),
        "proprietary",
    ),
}
# Expected IDs of the full license texts in /usr/share/common-licenses on Debian-based systems.
FULL_TEXT_LICENSE_IDS = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def brute_force_license_ids(text):
    """Return sentence IDs by trying every pattern on every sentence, with no keyword prefilter."""
    ids = []
    for sentence in map(str.lower, regex.split(licenses.SENTENCE_END, text or "")):
        normalized, matches = sentence, []
        for pattern, replacement in licenses.NORMALIZATION:
            normalized = regex.sub(pattern, replacement, normalized)
        for name, pattern in SENTENCES.items():
            if match := regex.search(pattern, normalized.strip()):
                negated = name in STATEMENTS and regex.search(
                    NEGATION, match.string[: match.end()]
                )
                sentence_id = "-".join(filter(None, [name, *match.groups()]))
                matches.append((match.end(), DENIED if negated else sentence_id))
        if matches or regex.search(LEGAL_WORDING, normalized):
            ids += [name for _, name in sorted(matches)] or [UNKNOWN]
        elif ids and ids[-1] != GAP and regex.search(licenses.TWO_WORDS, sentence):
            ids.append(GAP)
    return ids[:-1] if ids[-1:] == [GAP] else ids


def brute_force_match_rule(ids, pos, rule):
    """Match a rule at ``pos`` and return its end position and first version, or None on failure."""

    def matches_step(step):
        name, _, version = str(ids[pos] if pos < len(ids) else "").partition("-")
        return (name, bool(version)) == (step.rstrip("-#?"), "#" in step)

    def is_body(name):
        return isinstance(name, str) and name != "ALL_RIGHTS" and "_TITLE" not in name

    while ids[pos : pos + 2] == ["COPYRIGHT", "ALL_RIGHTS"]:
        pos += 2
    steps, versions = rule.sentences.split(), []
    for step, next_step in zip(steps, [*steps[1:], ""]):
        if step == "...":
            while pos < len(ids) and is_body(ids[pos]) and not matches_step(next_step):
                pos += 1
        elif step.endswith("?"):
            pos += matches_step(step)
        else:
            pos += bool(versions) and ids[pos : pos + 1] == [GAP]
            if not matches_step(step):
                return None
            versions, pos = [*versions, ids[pos].partition("-")[2]], pos + 1
    return pos, versions[0]


def by_brute_force(text):
    """Return ``(licenses, terms, sentence_ids)`` by applying each rule in turn to the ID list."""
    ids = brute_force_license_ids(text)
    reduced = list(ids)
    for rule in RULES:
        for start in range(len(reduced)):
            if match := brute_force_match_rule(reduced, start, rule):
                reduced[start : match[0]] = [
                    (rule.license.replace("#", match[1]), rule.terms)
                ]
    detected = dict(entry for entry in reduced if isinstance(entry, tuple))
    terms = max(
        detected.values(), key=TERMS.index, default="unknown" if ids else "none"
    )
    return (
        tuple(detected),
        "unknown" if DENIED in reduced and terms in TERMS[:2] else terms,
        tuple(ids),
    )


def test_detects_notices_embedded_in_other_text(spark):
    texts = [
        f"{make_prose(1, 40)}{notice}\n\n{make_prose(2, 40)}" for notice in NOTICES
    ]
    actual = sorted(
        row_multiset(scan_licenses(make_numbered_documents(spark, *texts)), "*")
    )
    assert dict(zip(NOTICES, (row[1:3] for row in actual))) == NOTICES
    assert [row[1:] for row in actual] == list(map(by_brute_force, texts))


def test_each_full_license_text_matches_one_license(spark):
    paths = [Path("/usr/share/common-licenses", name) for name in FULL_TEXT_LICENSE_IDS]
    if not all(path.exists() for path in paths):
        pytest.skip("This system has no copies of the common licences")
    texts = [path.read_text() for path in paths]
    actual = sorted(
        row_multiset(scan_licenses(make_numbered_documents(spark, *texts)), "*")
    )
    assert [row[1] for row in actual] == list(zip(FULL_TEXT_LICENSE_IDS.values()))
    assert [row[1:] for row in actual] == list(map(by_brute_force, texts))


def test_sentence_ids_preserve_text_order(spark):
    result = scan_licenses(
        make_numbered_documents(
            spark, f"{BSD} It is licensed to you. {WARRANTY_DISCLAIMER}"
        )
    ).first()
    expected = (
        "COPYRIGHT ALL_RIGHTS BSD_GRANT BSD_SOURCE BSD_BINARY UNKNOWN NO_WARRANTY"
    )
    assert result.sentence_ids == expected.split()


def test_edge_case_documents_and_notice_after_long_sentence(spark):
    long_row = (60, "licensed under " * 20_000 + "the ISC license", None)
    expected = Counter((row[0], (), "none") for row in make_edge_case_rows())
    expected[60, ("ISC",), "permissive"] = 1
    result = scan_licenses(make_documents(spark, [*make_edge_case_rows(), long_row]))
    assert row_multiset(result, "doc_id", "licenses", "terms") == expected
    assert scan_licenses(make_numbered_documents(spark)).isEmpty()


def test_rules_reference_known_sentences_and_terms():
    referenced = {
        step.rstrip("-#?") for rule in RULES for step in rule.sentences.split()
    }
    assert referenced <= {*SENTENCES, "..."}
    assert {rule.terms for rule in RULES} == set(TERMS)
