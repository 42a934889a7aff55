"""Find the licence of every file: its own notice, else that of the nearest directory above with a licence file.

Licence files and comment headers are first compared as a whole with the full
licence texts. Where none of them fits, short notices decide: the lines that
speak of a licence, the header and the licence file are compared with what
notices usually say. Texts are compared as sparse TF-IDF vectors by cosine. All
of it runs as SQL functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.common import ROW, stored

LEAST_COSINE = 0.6
LEAST_FULL_COSINE = 0.9  # full texts of different licences share much of their wording: MPL 1.1 and 2.0 have 0.89
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice|unlicense)([._-].*)?$"
LICENCE_WORDS = r"(?i)licen[cs]e|spdx|copyright|warranty|permission is hereby|redistribut|public domain"
COMMENT_LINE = r"^[ \t]*(#|//|/?\*|--|;|%)"

#: Full licence texts, each in a file named by its SPDX identifier.
FULL_TEXTS = Path(__file__).with_name("licence_texts")
#: What notices and short licence files say, by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License. SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
        " files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."
        " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as"
        " published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met",
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under the Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."],
}


def template_table(spark: SparkSession, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Templates as rows: template (number), licence, text."""
    rows = [(name, text) for name, texts in templates.items() for text in texts]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "template int, licence string, text string")


def full_texts() -> dict[str, list[str]]:
    """The full text of each licence in ``FULL_TEXTS``, by SPDX identifier."""
    return {path.stem: [path.read_text(encoding="utf-8")] for path in sorted(FULL_TEXTS.glob("*.txt"))}


def _terms(df: DataFrame, *keys: str) -> DataFrame:
    """Term counts of ``text`` per key: runs of letters, and of digits with inner points."""
    terms = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+|\p{N}+(?:\.\p{N}+)*"), F.lit(0))
    return df.select(*keys, F.explode(terms).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def match_templates(notices: DataFrame, templates: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Best licence of each distinct notice (digest, text): digest, licence, cosine.

    A term's weight is its count times ln((1 + n) / (1 + df)) + 1, with df of
    the n templates holding it. Ties go to the first licence in alphabetical order.
    """
    n = templates.count()
    counts = _terms(templates, "template", "licence")
    idf = counts.groupBy("term").agg((F.log((1 + F.lit(n)) / (1 + F.count(F.lit(1)))) + 1).alias("idf"))
    vectors = counts.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
    vectors = stored(vectors.select("template", "licence", "term", "idf", (F.col("weight") / length).alias("weight")), "licence-vectors")
    known = vectors.groupBy("term").agg(F.first("idf").alias("idf"), F.collect_list(F.struct("template", "licence", "weight")).alias("in_templates"))
    weighted = _terms(notices, "digest").join(known, "term", "left").withColumn("w", F.col("tf") * F.coalesce("idf", F.log(1.0 + F.lit(n)) + 1))
    # Terms outside every template have no partner; their part of the length is on a row without a template.
    parts = weighted.select("digest", "w", F.explode_outer("in_templates").alias("t")).groupBy("digest", "t.template", "t.licence")
    dots = parts.agg(F.sum(F.col("w") * F.col("t.weight")).alias("dot"))
    lengths = weighted.groupBy("digest").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    cosines = dots.where("template is not null").join(lengths, "digest").select("digest", "licence", (F.col("dot") / F.col("length")).alias("cosine"))
    best = cosines.groupBy("digest").agg(F.min(F.struct((-F.round("cosine", 9)).alias("less"), "licence")).alias("b"))
    return best.select("digest", "b.licence", (-F.col("b.less")).alias("cosine")).where(F.col("cosine") >= least_cosine)


def scan_licences(files: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Licence of every file in ``files`` (path, text, a ``_row`` number and more).

    Adds licence, cosine, found_in (``file``, ``directory`` or null) and
    licence_dir, the directory whose licence file decides. A file's own notice
    comes first; without one it has the licence of the nearest directory at or
    above its own that holds a licence file. A full licence text decides before
    any single line of it. A null path has no directory.
    """
    templates = template_table(files.sparkSession) if templates is None else templates
    parts = F.split("path", "/")
    rows = files.select(
        F.col(ROW), "text", F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("dir"),
        F.coalesce(F.element_at(parts, -1).rlike(LICENCE_FILE), F.lit(False)).alias("is_licence"),
    )
    speaking = rows.where(F.col("text").rlike(LICENCE_WORDS))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(LICENCE_WORDS))
    first = F.split(F.regexp_replace("text", r"\A\s+(?=\S)", ""), "\n")  # the header: comment lines before any other line
    others = F.array_position(F.transform(first, lambda line: line.rlike(COMMENT_LINE)), False)
    top = F.array_join(F.slice(first, 1, F.when(others > 0, others - 1).otherwise(F.size(first)).cast("int")), "\n")
    header = F.array(top, F.when(F.col("is_licence"), F.col("text")))
    said = F.concat(F.transform(lines, lambda t: F.struct(t.alias("text"), F.lit(False).alias("whole"))),
                    F.transform(header, lambda t: F.struct(t.alias("text"), F.lit(True).alias("whole"))))
    notices = speaking.select(ROW, "dir", "is_licence", F.explode(said).alias("said")).select(ROW, "dir", "is_licence", "said.*").where("text <> ''")
    notices = stored(notices.withColumn("digest", F.sha2("text", 256)), "licence-notices")
    distinct = notices.groupBy("digest").agg(F.first("text").alias("text"), F.max("whole").alias("whole"))
    full = match_templates(distinct.where("whole"), template_table(files.sparkSession, full_texts()), LEAST_FULL_COSINE)
    full = full.withColumn("part", F.lit(0))
    best = stored(full.unionByName(match_templates(distinct, templates).withColumn("part", F.lit(1))), "licence-matches")
    found = stored(notices.drop("text", "whole").join(best, "digest"), "licences-found")

    rank = F.struct("part", (-F.col("cosine")).alias("less"), "licence")
    own = found.groupBy(ROW).agg(F.min(rank).alias("own"))
    of_dir = found.where("is_licence and dir is not null").groupBy(F.col("dir").alias("above")).agg(F.min(rank).alias("theirs"))
    steps = F.split("dir", "/")
    above = rows.select("dir").where("dir is not null").distinct().select(
        "dir", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"), steps.alias("steps")
    ).select("dir", "depth", F.array_join(F.slice("steps", 1, F.col("depth")), "/").alias("above"))
    nearest = above.join(of_dir, "above").groupBy("dir").agg(F.max_by(F.struct("above", "theirs"), "depth").alias("up"))
    nearest = stored(nearest, "directory-licences")

    paths = files.drop("text", "licence", "cosine", "found_in", "licence_dir").withColumn("dir", F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/"))
    joined = paths.join(stored(own, "file-licences"), ROW, "left").join(nearest, "dir", "left")
    chosen = F.coalesce("own", "up.theirs")
    return joined.select(
        *[c for c in paths.columns if c != "dir"],
        chosen["licence"].alias("licence"),
        (-chosen["less"]).alias("cosine"),
        F.when(F.col("own").isNotNull(), "file").when(F.col("up").isNotNull(), "directory").alias("found_in"),
        F.when(F.col("own").isNull(), F.col("up.above")).alias("licence_dir"),
    )
