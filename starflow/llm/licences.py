"""Find licence statements in texts.

Every line is normalised to lower-case words and compared with licence
statements by the Dice coefficient of their word pairs. Two sets of pairs can
only reach the wanted similarity if their sizes are close, so a line is compared
only with the statements whose size allows it. Texts and lines without any of
the words that a similar line must have are left out before. Lines are compared
inside the row of their document, without any shuffle.

Statements, licence texts and file headers are also looked for in passages of
their own number of words, across line breaks and beside other words. Of
overlapping finds of different licences the most similar one counts.

Lines without two words have no pairs and never match. Null and empty texts
have no licence. Of equally similar statements the first by name is reported.
A document's licences are the different ones found on its lines, and
``best_line`` is the number of its most similar line, counted from 1.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual one-sentence licence notices.
STATEMENTS = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Released into the public domain under CC0 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
}
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} General Public License as "
        "published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is "
        "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
        "FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} General Public License for more details.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution. {0}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT "
        "HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
        "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")
#: Licence texts and the headers that files carry.
TEXTS = {
    "AGPL-3.0": _GNU.format("Affero", 3),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
                  "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
                  "law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES "
                  "OR CONDITIONS OF ANY KIND, either express or implied.",
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                                "products derived from this software without specific prior written permission. "),
    "GPL-2.0": _GNU.format("", 2),
    "GPL-3.0": _GNU.format("", 3),
    "LGPL-3.0": _GNU.format("Lesser", 3),
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
           "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
           "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
           "so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
           "substantial portions of the Software.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
               "with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
MIN_DICE = 0.8


def word_pairs(line: Column) -> Column:
    """The different neighbouring word pairs of a line, as strings."""
    words = F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.zip_with(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b)))


def telling_words(pairs: list[str], min_dice: float) -> set[str]:
    """Words of which a similar line must contain at least one.

    A similar line shares at least d / (2 - d) of the statement's pairs, so it
    cannot miss more than the rest; one pair beyond that number must be there.
    """
    spare = len(pairs) - ceil(len(pairs) * min_dice / (2 - min_dice) - 1e-9)
    longest = lambda pair: max(pair.split(" "), key=len)
    return {longest(pair) for pair in sorted(pairs, key=lambda p: (-len(longest(p)), p))[:spare + 1]}


def pairs_in_order(body: Column) -> Column:
    """All neighbouring word pairs of a text, across its lines, as (pair, line of its first word)."""
    words = F.flatten(F.transform(F.split(body, "\n", -1), lambda x, i: F.transform(
        F.array_remove(F.split(x, r"[^\p{L}\p{N}]+"), ""), lambda w: F.struct(w.alias("word"), (i + 1).alias("line")))))
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
                      lambda a, b: F.struct(F.concat_ws(" ", a["word"], b["word"]).alias("pair"), a["line"].alias("line"), b["line"].alias("last")))


def passages(name: str, rank: int, pairs: list[str], length: int, min_dice: float) -> Column:
    """Passages of ``_pairs`` with ``length`` pairs that are similar to a statement.

    The best passage begins with one of the statement's pairs, so only those
    places are compared, and only in texts that have enough of the pairs.
    """
    known = F.array(*[F.lit(p) for p in pairs])
    starts = F.filter(F.transform("_pairs", lambda x, i: F.when(F.array_contains(known, x["pair"]), i + 1)), lambda i: i.isNotNull())

    def compared(start: Column) -> Column:
        part = F.slice("_pairs", start, F.lit(length))
        own = F.array_distinct(part["pair"])
        return F.struct((F.lit(2.0) * F.size(F.array_intersect(own, known)) / (F.size(own) + len(pairs))).alias("dice"),
                        F.lit(-rank).alias("order"), F.lit(name).alias("licence"), F.element_at(part, 1)["line"].alias("line"),
                        F.element_at(part, -1)["last"].alias("last"), start.alias("start"), (start + F.size(part)).alias("end"))

    enough = F.size(F.array_intersect(F.col("_pairs.pair"), known)) >= ceil(len(pairs) * min_dice / (2 - min_dice) - 1e-9)
    return F.when(enough, F.filter(F.transform(starts, compared), lambda m: m["dice"] >= min_dice))


def scan_licences(docs: DataFrame, statements: dict[str, str] = STATEMENTS, text: str = "text",
                  min_dice: float = MIN_DICE, texts: dict[str, str] = TEXTS) -> DataFrame:
    """Add ``licences``, ``best_licence``, ``dice`` and ``best_line`` to every document."""
    spark = docs.sparkSession
    known = [(r["name"], r["pairs"]) for r in spark.createDataFrame(
        sorted(statements.items()), "name string, body string").select("name", word_pairs(F.col("body")).alias("pairs")).collect()]
    # dice = 2 * shared / (a + b), so b must lie between a * d / (2 - d) and a * (2 - d) / d.
    low = min(len(p) for _, p in known) * min_dice / (2 - min_dice)
    high = max(len(p) for _, p in known) * (2 - min_dice) / min_dice
    marks = sorted({word for _, pairs in known for word in telling_words(pairs, min_dice)})

    whole = [(r["name"], r["pairs"], r["length"]) for r in spark.createDataFrame(
        sorted([*statements.items(), *texts.items()]), "name string, body string").select(
            "name", word_pairs(F.col("body")).alias("pairs"), F.size(pairs_in_order(F.lower("body"))).alias("length")).collect()]
    all_marks = sorted({word for _, pairs, _ in whole for word in telling_words(pairs, min_dice)})

    def may_match(body: Column, words: list[str] = marks) -> Column:
        return reduce(or_, [F.contains(body, F.lit(word)) for word in words])

    lines = F.transform(F.split("_lower", "\n", -1), lambda x, i: F.struct((i + 1).alias("line"), x.alias("body")))
    worth = F.filter(lines, lambda x: may_match(x["body"]))
    paired = F.filter(F.transform(worth, lambda x: F.struct(x["line"].alias("line"), word_pairs(x["body"]).alias("pairs"))),
                      lambda x: F.size(x["pairs"]).between(low, high))
    paired = F.when(may_match(F.col("_lower")), paired)

    def compared(x: Column) -> Column:
        n = F.size(x["pairs"])
        scores = [F.when(n.between(len(pairs) * min_dice / (2 - min_dice), len(pairs) * (2 - min_dice) / min_dice),
                         F.struct((F.lit(2.0) * F.size(F.array_intersect(x["pairs"], F.lit(pairs))) / (n + len(pairs))).alias("dice"),
                                  F.lit(-rank).alias("order"), F.lit(name).alias("licence"), x["line"].alias("line")))
                  for rank, (name, pairs) in enumerate(known)]
        return F.array_max(F.array(*scores))

    none = F.array().cast("array<struct<dice:double,order:int,licence:string,line:int,last:int,start:int,end:int>>")
    better = lambda y, x: (y["licence"] != x["licence"]) & (F.struct(y["dice"], y["order"]) > F.struct(x["dice"], x["order"]))
    on_lines = F.filter("_lines", lambda x: ~F.exists("_passages", lambda y: better(y, x) & x["line"].between(y["line"], y["last"])))
    in_passages = F.filter("_passages", lambda x: ~F.exists(
        "_passages", lambda y: better(y, x) & (y["start"] < x["end"]) & (x["start"] < y["end"])))
    short = lambda found: F.transform(found, lambda m: F.struct(m["dice"], m["order"], m["licence"], m["line"]))
    return (docs.withColumn("_lower", F.lower(text)).withColumn("_paired", paired)
            .withColumn("_pairs", F.when(may_match(F.col("_lower"), all_marks), pairs_in_order(F.col("_lower"))))
            .withColumn("_lines", F.coalesce(F.filter(F.transform("_paired", compared), lambda m: m["dice"] >= min_dice), short(none)))
            .withColumn("_passages", F.concat(*[F.coalesce(passages(name, rank, pairs, length, min_dice), none)
                                                for rank, (name, pairs, length) in enumerate(whole)]))
            .withColumn("_found", F.concat(short(on_lines), short(in_passages)))
            .withColumn("_best", F.array_max("_found"))
            .withColumn("licences", F.coalesce(
                F.array_sort(F.array_distinct(F.transform("_found", lambda m: m["licence"]))), F.array().cast("array<string>")))
            .withColumn("best_licence", F.col("_best.licence")).withColumn("dice", F.col("_best.dice"))
            .withColumn("best_line", F.col("_best.line")).drop("_lower", "_paired", "_pairs", "_lines", "_passages", "_found", "_best"))


def licence_report(spark, tables: str) -> DataFrame:
    """The licences stated in every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return scan_licences(docs).drop("text")
