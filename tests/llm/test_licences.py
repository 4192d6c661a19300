"""Licence notices are told apart from each other and from talk about licences."""

from __future__ import annotations

import random

from partnerbook.llm.licences import chance_to_exceed, document_licences, train


def test_families(spark):
    draw = random.Random(3)
    # Made-up sentences as the text around notices.
    vocabulary = "the a license of driving was granted to any person under terms and the city copy free".split()
    talk = lambda: " ".join(draw.choice(vocabulary) for _ in range(25)) + "."
    notices = {
        1: ("Licensed under the Apache License, Version 2.0.", ["Apache"]),
        2: ("released under the MIT licence\nReleased under the MIT License.", ["MIT"]),
        3: ("Licensed under CC BY-NC 4.0.", ["CC BY-NC"]),
        4: ("This work is licensed under the GNU General Public License, version 2.", ["GPL"]),
        5: ("Redistribution and use in source and binary forms, with or without\nmodification", ["BSD"]),
        6: ("Her driving license was granted by the city.", []),
        7: ("Licensed under the GNU Lesser General Public License, version 3.", ["LGPL"]),
        8: ("SPDX-License-Identifier: AGPL-3.0-only", ["AGPL"]),
        9: ("Permission to use, copy, modify, and/or distribute this software for any purpose", ["ISC"]),
        80: ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        81: ("Released under CC0 1.0 Universal.", ["CC0"]),
        82: ("Made available under the terms of the Eclipse Public License 2.0.", ["EPL"]),
        83: ("Licensed under the Harbour License, Version 2.0.", ["unknown"]),
        84: ("Proprietary and confidential. Unauthorized copying of this file is prohibited.", ["unknown"]),
        85: ("Licensed under CC BY-ND 4.0.", ["unknown"]),
    }
    docs = [(i, f"{talk()}\n{notice}\n{talk()}") for i, (notice, _) in notices.items()]
    docs += [(i, f"{talk()}\n{talk()}") for i in range(10, 60)] + [(70, None), (71, ""), (None, "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = document_licences(frame, train(frame)).collect()
    assert len(found) == len(docs)
    got = {r.doc_id: r.licences for r in found}
    assert {i: got[i] for i in notices} == {i: families for i, (_, families) in notices.items()}
    assert all(not families for i, families in got.items() if i not in notices)
    assert document_licences(frame.limit(0), train(frame.limit(0))).count() == 0


def test_family_is_what_the_notice_grants(spark):
    expected = {
        "This plugin for Apache is licensed under the MIT License.": ["MIT"],
        "Licensed under the MIT License, unlike the GPL version.": ["MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache", "MIT"],
        "The drug was distributed by the company under an exclusive license.": [],
        "Meals are provided by the school with a licence.": [],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "We moved to town. The code is released under the ISC License. It rained.": ["ISC"],
    }
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(expected)], "doc_id long, text string, id string")
    found = document_licences(docs, train(docs.limit(0))).orderBy("doc_id").collect()
    assert [r.licences for r in found] == list(expected.values())


def test_all_sentences_decide_how_sure_to_be(spark):
    # Made-up chances. The first sentence is a known notice, the others resemble none.
    likely = [("Released under the MIT License", 0.99)] + [(f"the river rose {i} times", i / 100) for i in range(51, 96)]
    frame = spark.createDataFrame(likely, "text string, chance double")
    assert chance_to_exceed(frame, 900) == 0.95
    assert chance_to_exceed(frame, 3000) == 0.92
    assert chance_to_exceed(frame, 1_000_000) == 0.0
