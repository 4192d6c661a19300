"""Licence notices in documents, by family.

A logistic regression on words and word pairs reads every sentence twice over. First it
tells notices from other text; how sure it must be is set on all sentences of the corpus,
so that hardly any of them passes wrongly. Then it names the family of each licence that a notice
grants, from the words that grant it: "a plugin for Apache, licensed under MIT" grants MIT.
Notices that fit no family are a class of their own, ``unknown``. A prediction counts only
if the words also resemble known notices of the predicted family.

The model learns from well-known notices, from licence names in usual phrases, from talk
about licences that grants nothing, and from sentences of the corpus.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from partnerbook.llm.columns import bound
from partnerbook.llm.components import stored

#: Well-known notices of each family.
NOTICES = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation, either version 3 of the License, or"
        " any later version",
        "Licensed under the AGPL version 3",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
        "Released under the Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        "Licensed under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
        "Released under the CC BY-SA 4.0 license",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC 4.0",
        "Released under the CC BY-NC-SA 4.0 license",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
        " this work",
        "Released under CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " 2.0 which is available at eclipse.org/legal/epl-2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or any"
        " later version",
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GPL version 2",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation; either version 2.1 of the License, or"
        " any later version",
        "Licensed under the LGPL version 3",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction",
        "Released under the MIT License",
        "Licensed under the MIT license",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, you can obtain one at mozilla.org/MPL/2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}
NOTICES["Unlicense"] = [
    "This is free and unencumbered software released into the public domain",
    "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code"
    " form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
    "SPDX-License-Identifier: Unlicense",
]
#: A notice whose family is none of these, and what such notices say.
UNKNOWN = "unknown"
NOTICES[UNKNOWN] = [
    "Proprietary and confidential",
    "Unauthorized copying of this file, via any medium, is strictly prohibited",
    "This document may not be copied, reproduced or distributed without prior written permission",
    "Use of this software is subject to the terms of the license agreement",
]
#: How licences of each family are called.
NAMES = {
    "AGPL": ["AGPL", "AGPL version 3", "AGPL-3.0", "GNU Affero General Public License", "GNU AGPL"],
    "Apache": ["Apache License", "Apache License, Version 2.0", "Apache-2.0", "Apache 2.0 license", "Apache"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license", "BSD"],
    "CC BY": [
        "CC BY 4.0", "CC-BY", "CC BY-SA 4.0", "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution-ShareAlike License",
    ],
    "CC BY-NC": [
        "CC BY-NC 4.0", "CC-BY-NC", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial License",
    ],
    "CC0": ["CC0", "CC0 1.0 Universal", "CC0 license", "CC Zero"],
    "EPL": ["EPL", "EPL-2.0", "Eclipse Public License", "Eclipse Public License 2.0"],
    "GPL": ["GPL", "GPL version 2", "GPL-3.0", "GNU General Public License", "GNU General Public License, version 3", "GNU GPL"],
    "ISC": ["ISC", "ISC License"],
    "LGPL": ["LGPL", "LGPL version 3", "LGPL-2.1", "GNU Lesser General Public License", "GNU Library General Public License"],
    "MIT": ["MIT", "MIT License", "MIT-style license", "MIT (Expat) license"],
    "MPL": ["MPL", "MPL-2.0", "Mozilla Public License", "Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense", "The Unlicense"],
    # Licences outside these families, and notices that name none.
    UNKNOWN: [
        "Artistic License 2.0", "Boost Software License", "BSL-1.0", "CC BY-ND 4.0", "CDDL-1.0", "Commercial License",
        "Creative Commons Attribution-NoDerivatives License", "European Union Public Licence", "Microsoft Public License",
        "Open Database License", "Open Software License, version 3", "PostgreSQL License", "Python License", "SIL Open Font License",
        "WTFPL", "zlib License", "License", "License, Version 2.0", "License, version 3", "Public License", "Public License 2.0",
        "3.0 International License", "Community License 1.0", "custom license",
    ],
}
#: How a name is used to grant a licence.
GRANTS = [
    "Licensed under {}",
    "Licensed under the {}",
    "is licensed under the {}",
    "This work is licensed under a {}",
    "Released under {}",
    "Released under the {}",
    "distributed under the terms of the {}",
    "Made available under the terms of the {}",
    "Published under the {}",
    "available under the {}",
    "covered by the {}",
    "SPDX-License-Identifier: {}",
    "Licensed under the {}, unlike the others",
    "Released under the {}, not the older version",
]
#: How a name is used without granting anything.
MENTIONS = ["unlike the {}", "a plugin for {}", "{} is widely used", "we compared the {} with others", "he wrote about {}"]
#: Talk of other licences.
TALK = [
    "Her driving license was granted by the city",
    "The drug is distributed by the company under an exclusive license",
    "Meals are provided by the school with a licence",
    "The bar lost its licence to sell alcohol",
    "He was released under the condition that he would return",
    "The book was published under a false name",
    "Copies were distributed under the table",
    "You need a licence to fish in this lake",
    "The terms of the agreement were granted to any person in the city",
    "The broadcaster operates under a licence from the state",
    "The patent was licensed to a rival for a fee",
    "Food is provided under the terms of the contract",
    "The technology was made available by the university under a license",
    "A copy of the licence was sent to the office free of charge",
]
#: The class of sentences that are no notice.
NO_NOTICE = "none"
FEATURES = 1 << 14
BACKGROUND_DOCS = 2000
#: Share of the corpus's own sentences that may pass for a notice before they are compared with known ones.
FALSE_NOTICES = 0.001
#: Share of a grant's word pairs (of ``ENOUGH_PAIRS`` if it has more) that known notices must have.
SHARED_PAIRS = 0.5
ENOUGH_PAIRS = 8
#: Ends of sentences. Other stops are inside names ("v. 2.0").
SENTENCE_END = r"[\r\n]+|(?<=[.!?;]) +(?=\p{Lu})"
#: What a sentence says before it grants something, and its comparison with what it does not grant.
ASIDE = (
    r"(?i)^.*?(?=\b(?:licen[sc]ed|released|distributed|published|available|covered|governed) (?:under|by) )"
    r"|,? \b(?:unlike|but not|instead of|rather than|whereas|while) .*$"
)
#: Between two licences offered together: the next one starts with a capital.
NEXT_OFFER = r" (?:or|and|OR|AND|and/or) (?=(?:under )?(?:the )?\p{Lu})"


@dataclass
class LicenceModel:
    """A fitted classifier and its classes in order."""

    classes: list[str]
    regression: LogisticRegressionModel


def words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def pairs(tokens: Column) -> Column:
    """Neighbouring words as one term each."""
    follower = F.slice(tokens, F.lit(2), F.greatest(F.size(tokens) - 1, F.lit(0)))
    return F.zip_with(F.slice(tokens, F.lit(1), F.size(follower)), follower, lambda a, b: F.concat_ws(" ", a, b))


def sentences(docs: DataFrame) -> DataFrame:
    """(doc_id, sentence, text) for every sentence with words, numbered; null texts have none."""
    split = docs.select("doc_id", F.posexplode(F.split("text", SENTENCE_END)).alias("sentence", "text"))
    return split.where(F.col("text").rlike(r"[\p{L}\p{N}]"))


def _features(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("tokens", words(F.col("text")))
    rows = rows.withColumn("terms", F.concat("tokens", pairs(F.col("tokens"))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(rows)


def _known_texts() -> list[tuple[str, str]]:
    """(family, text) of whole notices, of all runs of twelve words in them, and of names in use."""
    texts = [(NO_NOTICE, text) for text in TALK]
    for family, notices in NOTICES.items():
        for notice in notices:
            found = notice.split()
            texts += [(family, " ".join(found[i : i + 12])) for i in range(max(len(found) - 11, 1))] + [(family, notice)]
    for family, names in NAMES.items():
        texts += [(family, grant.format(name)) for name in names for grant in GRANTS]
        texts += [(NO_NOTICE, mention.format(name)) for name in names for mention in MENTIONS]
    return texts


def _resemblance(tokens: Column, family: Column | None = None) -> Column:
    """The share of word pairs that known notices of a family, or of the likest one, have too."""
    known: dict[str, dict[str, None]] = {}
    for name, text in _known_texts():
        terms = re.findall(r"[^\W_]+", text.lower())
        known.setdefault(name, {}).update(dict.fromkeys(" ".join(pair) for pair in zip(terms, terms[1:])))
    of_family = F.create_map(
        *[part for name in NOTICES for part in (F.lit(name), F.split(F.lit("|".join(known[name])), r"\|"))]
    )
    compared = F.map_values(of_family) if family is None else F.array(of_family[family])

    def share(own: Column) -> Column:
        enough = F.greatest(F.least(F.size(own), F.lit(ENOUGH_PAIRS)), F.lit(1))
        return F.array_max(F.transform(compared, lambda known: F.size(F.array_intersect(own, known)))) / enough

    return bound(F.array_distinct(pairs(tokens)), share)


def train(docs: DataFrame, background_docs: int = BACKGROUND_DOCS) -> LicenceModel:
    """Fit on known notices and on the sentences of at most ``background_docs`` documents.

    Sentences that resemble a notice are no background.
    """
    known = docs.sparkSession.createDataFrame(_known_texts(), "family string, text string")
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(background_docs).distinct()
    background = sentences(docs.join(chosen, "doc_id")).where(_resemblance(words(F.col("text"))) < SHARED_PAIRS)
    classes = [NO_NOTICE, *sorted(NOTICES)]
    label = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("family")) - 1
    texts = known.union(background.select(F.lit(NO_NOTICE), "text"))
    rows = _features(texts).select(label.cast("double").alias("label"), "features").cache()
    regression = LogisticRegression(maxIter=30, regParam=1e-4, family="multinomial").fit(rows)
    rows.unpersist()
    return LicenceModel(classes, regression)


def _notice_chance() -> Column:
    return 1 - F.get(vector_to_array("probability"), F.lit(0))


def chance_to_exceed(likely: DataFrame, n_sentences: int) -> float:
    """How sure the model must be, so that few of a corpus's sentences pass without resembling a notice.

    ``likely`` has the (text, chance) of all sentences with even odds or better.
    """
    others = likely.where(_resemblance(words(F.col("text"))) < SHARED_PAIRS).select("chance")
    first_refused = others.orderBy(F.desc("chance")).offset(int(FALSE_NOTICES * n_sentences)).first()
    return first_refused["chance"] if first_refused else 0.0


def licence_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Every licence granted: (doc_id, sentence, family, chance, text).

    All sentences of all documents are classified, and all of them decide how sure the model
    must be. The likely ones are kept in a table meanwhile. One that offers several licences is a
    notice of each. Notices of no known family have the family ``unknown``.
    """
    read = model.regression.transform(_features(sentences(docs)))
    seen = Observation()
    read = read.select("doc_id", "sentence", "text", _notice_chance().alias("chance")).observe(seen, F.count("*").alias("n"))
    likely = stored(read.where("chance >= 0.5"), "likely-notices")
    sure = F.col("chance") > chance_to_exceed(likely, seen.get.get("n", 0))
    notices = likely.where(sure).select("doc_id", "sentence", F.col("text").alias("whole"))
    offers = F.split(F.regexp_replace("whole", ASIDE, ""), NEXT_OFFER)
    # What grants the first licence grants the others too.
    offers = F.transform(offers, lambda offer, i: F.when(i == 0, offer).otherwise(F.concat(F.lit("Licensed under "), offer)))
    grants = _features(notices.withColumn("text", F.explode(offers)))
    families = F.slice(vector_to_array("probability"), F.lit(2), F.lit(len(model.classes) - 1))
    named = model.regression.transform(grants).withColumn("chances", families)
    named = named.withColumn("chance", F.array_max("chances")).withColumn(
        "family",
        F.get(F.array(*[F.lit(c) for c in model.classes]), F.array_position("chances", F.col("chance")).cast("int")),
    )
    confirmed = named.where((_notice_chance() >= 0.5) & (_resemblance(F.col("tokens"), F.col("family")) >= SHARED_PAIRS))
    return confirmed.select("doc_id", "sentence", "family", "chance", F.col("whole").alias("text"))


def document_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """(doc_id, licences, n_notices) for every document; families are sorted, each once.

    Documents without a notice have an empty list. Repeated rows count together, and so
    do rows without an id.
    """
    found = licence_notices(docs, model).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("family")).alias("licences"), F.count("*").alias("n_notices")
    )
    found = found.withColumnRenamed("doc_id", "id")
    return docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id",
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
    )
