"""Find licence notices in text and name the licence family.

A logistic regression over the word n-grams of such notices, trained here from notices of
each family and from all other text of the corpus, gives every paragraph a family or none. A paragraph whose best family is less likely than nearly
all other text of the corpus gets at most is ``unknown``. A named family is
confirmed by comparing the paragraph with the family's notices. Everything
over text is a DataFrame expression.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import materialize

#: Common ways to state each licence.
NOTICES = {
    "apache": ("Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004",
               "you may not use this file except in compliance with the License", "SPDX-License-Identifier: Apache-2.0"),
    "bsd": ("Licensed under the BSD 3-Clause License.", "Released under the BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "SPDX-License-Identifier: BSD-3-Clause"),
    "cc": ("Licensed under CC BY 4.0.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.",
           "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.", "Released under the GPL.",
            "GNU Lesser General Public License version 2.1", "SPDX-License-Identifier: GPL-3.0-or-later"),
    "mit": ("Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "SPDX-License-Identifier: MIT"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Released under the Mozilla Public License.", "SPDX-License-Identifier: MPL-2.0"),
}
#: Names of each licence, and sentences that grant it by name.
NAMES = {
    "apache": ("Apache License 2.0", "Apache 2.0", "Apache License", "Apache Software License"),
    "bsd": ("BSD License", "BSD 3-Clause", "BSD 2-Clause", "3-clause BSD license", "New BSD License"),
    "cc": ("CC BY 4.0", "CC BY 3.0", "CC BY-SA 4.0", "CC BY-SA 3.0", "CC BY-NC 4.0", "CC BY-ND 4.0", "CC BY-NC-SA 4.0", "CC0 1.0",
           "CC0", "Creative Commons Attribution", "Creative Commons License"),
    "gpl": ("GPL", "GPLv2", "GPLv3", "GPL 3.0", "GPL v2", "LGPL", "LGPLv2", "LGPLv3", "AGPL", "AGPLv3", "GNU GPL",
            "GNU General Public License", "GNU Affero General Public License"),
    "mit": ("MIT License", "MIT Licence", "Expat License"),
    "mpl": ("MPL 2.0", "MPLv2", "Mozilla Public License", "Mozilla Public License 2.0"),
}
GRANTS = ("{}", "Released under the {}.", "Distributed under {}.", "Licensed under {}.", "Available under the terms of the {}.")
#: Text that speaks of licences, permission or copyright without granting one.
OTHER = (
    "He lost his driving licence after the accident.", "The licensed physician signed the form.",
    "A fishing license costs ten dollars a year.", "All rights reserved.", "Copyright 2019 by the author.",
    "Ask for permission before you enter the building.", "The city may revoke the license of the bar.",
    "Poets take some license with the facts.", "The software license fee rose again this year.",
    "The album was released under a new title.", "Leaflets were distributed under the doors.", "Available under the counter.",
    "The terms of the contract were kept secret.", "The general public may enter on Sundays.",
)
#: What likely grants a licence, and so can't serve as an example of text that doesn't. All text is classified.
_GRANTING = (r"(?i)permission is hereby|redistribution and use|except in compliance|spdx|under (the |an? )?([\w.-]+ ){0,5}licen[cs]e|"
             + "|".join(rf"\b{re.sub('[ -]', '[ -]', n)}\b" for names in NAMES.values() for n in names))
#: Text without any of these grants nothing, which is quicker to see. Hyphens are spaces here.
_HINTS = sorted({"permission is hereby", "redistribution and use", "except in compliance", "spdx", "licen"} | {
    n.lower().replace("-", " ")[:4] for names in NAMES.values() for n in names if "licen" not in n.lower()})
#: What the corpus's paragraphs weigh together in the training, at most; a notice weighs 20.
CORPUS_WEIGHT = 2_000


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _vocabulary(texts: list[str], n: int) -> list[str]:
    """All runs of ``n`` words, as ``_words`` and ``NGram`` make them of these ASCII texts."""
    split = [re.findall("[a-z0-9]+", t.lower()) for t in texts]
    return sorted({" ".join(words[i : i + n]) for words in split for i in range(len(words) - n + 1)})


def _other_text(docs: DataFrame, text_col: str, features: PipelineModel) -> DataFrame:
    """All distinct paragraphs that grant no licence, as ``features`` and the number ``n`` that have them, in two halves by ``part``."""
    hinted = F.exists(F.array(F.translate(F.lower("text"), "-", " ")), lambda t: reduce(or_, (F.contains(t, F.lit(h)) for h in _HINTS)))
    texts = docs.select(F.explode(F.split(text_col, "\n")).alias("text")).where(
        (F.length("text") > 0) & ~(hinted & F.col("text").rlike(_GRANTING)))
    found = features.transform(texts.withColumn("w1", _words(F.col("text")))).select("features", F.xxhash64("text").alias("h")).distinct()
    return found.groupBy("features", F.pmod(F.xxhash64("h"), F.lit(2)).alias("part")).agg(F.count("*").alias("n"))


def train(docs: DataFrame, text_col: str = "text", unlike: float = 0.999) -> tuple[PipelineModel, float]:
    """The classifier, and the probability above which a family counts.

    ``unlike`` is the share of paragraphs without a licence whose best family
    must stay below that probability. All such paragraphs of ``docs`` take
    part: half of them train, half calibrate.
    """
    spark: SparkSession = docs.sparkSession
    families = ["none", *NOTICES]
    made = [(float(families.index(f)), n, 20.0) for f, notices in NOTICES.items() for n in notices]
    made += [(float(families.index(f)), g.format(n), 5.0) for f, names in NAMES.items() for n in names for g in GRANTS]
    made += [(0.0, n, 20.0) for n in OTHER]
    known = [text for _, text, _ in made]
    steps = [NGram(n=n, inputCol="w1", outputCol=f"w{n}") for n in (2, 3)]
    steps += [CountVectorizerModel.from_vocabulary(_vocabulary(known, n), f"w{n}", f"f{n}").setBinary(True) for n in (1, 2, 3)]
    features = PipelineModel([*steps, VectorAssembler(inputCols=["f1", "f2", "f3"], outputCol="features")])
    other = materialize(_other_text(docs, text_col, features))
    trains = other.where("part = 0")
    weight = min(1.0, CORPUS_WEIGHT / (trains.agg(F.sum("n")).first()[0] or 1))
    rows = features.transform(spark.createDataFrame(made, "label double, text string, weight double").coalesce(1).withColumn(
        "w1", _words(F.col("text")))).select("label", "features", "weight").union(
        trains.select(F.lit(0.0), "features", F.col("n") * weight))
    model = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.2, maxIter=20, weightCol="weight").fit(rows)
    # In steps of a ten-thousandth the counts stay few, however many paragraphs there are.
    cut = _with_best(model.transform(other.where("part = 1"))).agg(F.percentile(F.round("likely", 4), unlike, F.col("n"))).first()[0]
    return PipelineModel([*features.stages, model]), max(0.5, min(0.95, cut or 0.0))


def _with_best(scored: DataFrame) -> DataFrame:
    """Adds the best family's number and its probability."""
    found = scored.withColumn("p", F.slice(vector_to_array("probability"), 2, len(NOTICES)))
    return found.withColumn("likely", F.array_max("p")).withColumn("best", F.array_position("p", F.col("likely")).cast("int"))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", alike: float = 0.5) -> DataFrame:
    """Licence notices of every text.

    Returns per row the id, ``n_notices`` and ``notices``: the paragraph's
    number from 0, the family or ``unknown``, its probability, and
    ``confirmed``, whether at least ``alike`` of the word pairs of one of the
    family's notices are in the paragraph. Paragraphs are lines. Those taken
    for other text are not listed.

    A null or empty text has no notices; repeated rows get equal results.
    Columns other than the two named are not read.
    """
    model, least = train(docs, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    paragraphs = rows.select("row", F.posexplode(F.split("text", "\n")).alias("paragraph", "text")).where(F.trim("text") != "")
    names = F.array(*map(F.lit, NOTICES))
    pairs = lambda words: F.array_distinct(F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - 2)), lambda i: F.concat_ws(
        " ", F.get(words, i), F.get(words, i + 1))))
    templates = F.array(*(F.array(*(pairs(_words(F.lit(n))) for n in notices)) for notices in NOTICES.values()))
    found = _with_best(model.transform(paragraphs.withColumn("w1", _words(F.col("text"))))).where(F.get(vector_to_array("probability"), F.lit(0)) < 0.5)
    known = F.exists(F.get(templates, F.col("best") - 1), lambda t: F.size(F.array_intersect(t, pairs(F.col("w1")))) >= alike * F.size(t))
    found = found.withColumn("family", F.when(F.col("likely") >= least, F.get(names, F.col("best") - 1)).otherwise("unknown"))
    notices = found.groupBy("row").agg(F.array_sort(F.collect_set(F.struct(
        "paragraph", "family", F.round("likely", 4).alias("probability"),
        (known & (F.col("family") != "unknown")).alias("confirmed")))).alias("notices"))
    return rows.select("id", "row").join(notices, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce(F.array_size("notices"), F.lit(0)).cast("long").alias("n_notices"), "notices")
