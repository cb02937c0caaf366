"""Find licence texts by the digest of their canonical form.

A text is brought into a canonical form in which copies of one licence are
equal: lower case, no punctuation, no copyright lines, one spelling for words
with several.  Its digest is then looked up among the digests of known licences.
Whole texts are looked up, and each line and each paragraph, as licence notices
fill one of these.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.tables import read_table

# The usual headings of full texts, which are stored without them.
HEADINGS = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License",
                     "The Simplified BSD License", "BSD License", "The BSD License", "BSD-2-Clause", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License",
                     "The New BSD License", "Modified BSD License", "Revised BSD License", "BSD License", "The BSD License", "BSD-3-Clause"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal"],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "GPL-1.0": ["GNU General Public License Version 1, February 1989"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)", "ISC"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT", "Expat License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
}

# Copies of a licence may end before or after this line, or go on with advice on its use.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

APACHE_HEADER = ('the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                 "You may obtain a copy of the License at")
APACHE_ADDRESS = " http://www.apache.org/licenses/LICENSE-2.0"
APACHE_DISCLAIMER = (' Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
                     "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                     "governing permissions and limitations under the License.")
APACHE_FOUNDATION = ("Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file "
                     "distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to you under ")
MOZILLA_HEADER = ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
                  "with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")

# Name and version by which the headers of source files call the GNU licences.
GNU_LICENCES = {
    "GPL-1.0": ("GNU General Public License", "1"), "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"), "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"), "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

# Notices by which a text is put under a licence in one sentence or paragraph.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License");',
                   *(opening + APACHE_HEADER + rest for opening in ("Licensed under ", APACHE_FOUNDATION)
                     for rest in ("", APACHE_ADDRESS, APACHE_ADDRESS + APACHE_DISCLAIMER))],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "Licensed under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "This work is licensed under CC0 1.0.", "This work is marked with CC0 1.0 Universal.",
                "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
                "software to the public domain worldwide. This software is distributed without any warranty."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": [MOZILLA_HEADER, "Licensed under the Mozilla Public License, version 2.0."],
}

# Words that stand for the same in licence texts.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "cancelled": "canceled", "catalogue": "catalog",
    "centre": "center", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill", "fulfilment": "fulfillment", "https": "http",
    "licence": "license", "licences": "licenses", "licenced": "licensed", "merchantibility": "merchantability",
    "organisation": "organization", "programme": "program", "recognise": "recognize", "whilst": "while", "wilful": "willful",
}

# Wordings of canonical texts that name a holder or an address and so differ between copies, and what stands for them.
VARIABLE_WORDINGS = {
    r"neither the name of .{1,200}? nor the names of": "neither the name of the holder nor the names of",
    r"this software is provided by .{1,200}? as is": "this software is provided by the holder as is",
    r"in no event shall .{1,200}? be liable": "in no event shall the holder be liable",
    r" 51 franklin st(reet)? fifth floor boston ma 02110 1301( usa)?\b": "",
    r" 59 temple place suite 330 boston ma 02111 1307( usa)?\b": "",
    r" 675 mass ave cambridge ma 02139( usa)?\b": "",
}


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line of a text; lines with nothing left are empty."""
    spellings = F.create_map(*(F.lit(word) for pair in SPELLINGS.items() for word in pair))
    several = r"\b(" + "|".join(SPELLINGS) + r")\b"

    def spelled(line: Column) -> Column:
        words = F.transform(F.split(line, " "), lambda word: F.coalesce(F.try_element_at(spellings, word), word))
        return F.when(line.rlike(several), F.array_join(words, " ")).otherwise(line)

    def canonical(line: Column) -> Column:
        # A line after "(c)" can also be the third item of a list.
        holder = line.rlike(r"^\W*(copyright\b.*(\d{4}|\(c\)|©|[\[<{](yyyy|year))|\(c\)(.*\b(19|20)\d\d\b|\W*copyright\b|\s*(\S+\s+){0,3}\S+\s*$)"
                            r"|©|all rights reserved\W*$)")
        return F.when(holder, "").otherwise(spelled(F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))))

    return F.transform(F.split(F.lower(text), r"\R"), canonical)


def whole_text(lines: Column) -> Column:
    text = F.array_join(F.filter(lines, lambda line: line != ""), " ")
    for wording, common in VARIABLE_WORDINGS.items():
        text = F.regexp_replace(text, wording, common)
    return text


def paragraphs(lines: Column) -> Column:
    """(line, text) of each run of two or more lines with words; `line` is the number of its first line."""
    def places(step: int) -> Column:
        """The numbers of the lines with words that have none beside them in one direction."""
        edges = F.transform(lines, lambda line, i: F.when((line != "") & (F.coalesce(F.get(lines, i + step), F.lit("")) == ""), i + 1))
        return F.filter(edges, lambda number: number.isNotNull())

    runs = F.zip_with(places(-1), places(1), lambda first, last: F.struct(first.alias("first"), last.alias("last")))
    return F.transform(F.filter(runs, lambda run: run["first"] < run["last"]), lambda run: F.struct(
        run["first"].alias("line"), F.array_join(F.slice(lines, run["first"], run["last"] - run["first"] + 1), " ").alias("text")))


def full_texts(licence: str, text: str) -> list[str]:
    """The forms in which a full licence text is handed on: with and without its heading, list numbers and advice on its use."""
    bodies = [text]
    if END_OF_TERMS in text:
        terms = text[:text.index(END_OF_TERMS)]
        bodies += [terms, terms + END_OF_TERMS]
    if licence.startswith("BSD"):
        bodies.append(re.sub(r"(?m)^\d\. ", "", text))
    return [f"{heading}\n{body}" for heading in ("", *HEADINGS.get(licence, [])) for body in bodies]


def gnu_notices(name: str, version: str) -> list[str]:
    """The first paragraph of the headers that put a source file under a GNU licence."""
    publisher = "as published by the Free Software Foundation"
    terms = [f"{name} {publisher}; either version {version} of the License, or (at your option) any later version.",
             f"{name} {publisher}; version {version} of the License.", f"{name} {publisher}, version {version}.",
             f"{name} version {version} {publisher}."]
    return [f"This {work} is free software; you can redistribute it and/or modify it under the terms of the {term}"
            for work in ("program", "library", "software", "file") for term in terms]


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences and notices that come with this package."""
    stored = {path.name.removesuffix(".txt"): path.read_text() for path in files(__package__).joinpath("licence_texts").iterdir()}
    texts = [(name, form) for name, text in stored.items() for form in full_texts(name, text)]
    texts += [(name, text) for name, notices in NOTICES.items() for text in notices]
    texts += [(name, text) for name, called in GNU_LICENCES.items() for text in gnu_notices(*called)]
    texts += [(name, f"SPDX-License-Identifier: {name}{suffix}") for name in sorted({*stored, *NOTICES})
              for suffix in (("", "-only", "-or-later", "+") if name.startswith(("GPL", "LGPL", "GFDL")) else ("",))]
    return spark.createDataFrame(texts, "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, licence, whole_text, line) for each text, paragraph or line that is a known licence.

    `line` counts from 1, is the first line of a paragraph, and is null where the
    whole text matched.  Null and empty texts match nothing; a repeated row gives
    its results again.  If several licences share a canonical form, each of them
    is given.  `licences` is a list of texts, at most some thousands: their digests
    go to every executor, and the documents stay where they are.
    """
    known = (licences.select("licence", F.sha2(whole_text(canonical_lines(F.col("text"))), 256).alias("digest"))
             .where(F.col("digest") != F.sha2(F.lit(""), 256)).distinct())
    lines = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                        canonical_lines(F.col(text_column)).alias("lines"))
    whole = F.array(F.struct(F.lit(0).alias("line"), whole_text(F.col("lines")).alias("text")))
    each = F.transform("lines", lambda line, i: F.struct((i + 1).alias("line"), line.alias("text")))
    parts = F.when(F.size("lines") > 1, F.concat(each, paragraphs(F.col("lines")))).otherwise(F.array())
    units = lines.select("id", "row", F.inline(F.concat(whole, parts)))
    digests = units.where("text <> ''").select("id", "row", "line", F.sha2("text", 256).alias("digest"))
    # A notice's first line can be a notice too.
    found = digests.join(F.broadcast(known), "digest").dropDuplicates(["row", "licence", "line"])
    return found.select("id", "licence", (F.col("line") == 0).alias("whole_text"), F.when(F.col("line") > 0, F.col("line")).alias("line"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence text and licence notice in the documents."""
    found = find_licences(read_table(spark, tables_dir, "documents"), known_licences(spark))
    return found.withColumnRenamed("id", "doc_id")
