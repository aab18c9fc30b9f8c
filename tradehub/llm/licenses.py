"""Licence scans by canonical digest.

A text is brought to a canonical form (lower case, no punctuation, no copyright statements, one spelling for words
that are written in several ways) and hashed.  Texts with the same digest as a known licence text are that licence.
Whole documents are compared, and so are their paragraphs and lines, since notices are often embedded.  Longer texts
of several paragraphs are also looked for anywhere in a document.  ``license_texts`` holds full texts by SPDX identifier.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.llm.tables import written
from tradehub.sources.tables import table

# Spellings that licences treat as equal: found word, canonical word.
EQUIVALENT = (("licence", "license"), ("licenced", "licensed"), ("sublicence", "sublicense"),
              ("noncommercial", "non commercial"), ("merchantibility", "merchantability"), ("organisation", "organization"),
              ("favour", "favor"), ("https", "http"), ("v2", "version 2"), ("v3", "version 3"))

# Every known text holds one of these, so texts with none of them need no canonical form.
MARKS = "licen|permission|redistribution|public domain|warranty"

# A copyright statement starts a line: the word or sign, then (c), a year, a placeholder or a name.  It ends with the line or
# where licence wording follows.  Wording that wraps before "copyright holders" or "(c) You must" is none.
_WORDING = ("holders?|owners?|notices?|licen[sc]es?|laws?|statements?|interests?|disclaimers?|permission|protection|treat(?:y|ies)|"
            "and|or|is|in|to|of|as|for|on|that|this|if|may|shall|will|can|are|act|status|information|rights?")
COPYRIGHT = (
    r"(?m)^[^\p{L}\p{N}\n©(]*(?:"
    rf"(?i:copyright)\b[\s:&&[^\n]]*(?:(?i:\(c\)|©|\d{{4}}|[\[<{{])|(?!(?i:{_WORDING})\b)\p{{Lu}})"
    r"|©|(?i:\(c\))[ \t]*(?:(?i:copyright)\b|\d{4}|(?:\p{Lu}[\p{L}.&-]*[ ,\t]*)+$))"
    r".*?(?=$|[.,;)][ \t]+(?i:(?:is |are )?(?:licen[sc]ed|released|distributed|dedicated|permission|redistribution|this |the above)))"
    r"|^\W*(?i:all rights reserved)\W*?$")

LONG_TEXT = 300         # characters of a canonical text from which it is looked for anywhere in a document

MIT_TITLES = ("", "MIT License ", "The MIT License ", "The MIT License (MIT) ", "MIT License (MIT) ", "Expat License ")
ISC_TITLES = ("", "ISC License ", "The ISC License ", "ISC License (ISC) ")
BSD_TITLES = {2: ("", "BSD 2-Clause License ", "The BSD 2-Clause License ", 'BSD 2-Clause "Simplified" License ', "Simplified BSD License "),
              3: ("", "BSD 3-Clause License ", "The BSD 3-Clause License ", 'BSD 3-Clause "New" or "Revised" License ', "New BSD License ",
                  "BSD License ", "The BSD License ")}
BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. ",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. ",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. ")
BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT '
    "NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL "
    "THE COPYRIGHT {} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
GNU_NOTICE = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
              "Free Software Foundation; either version {2} of the License, or (at your option) any later version.")
GNU_LICENSES = (("GPL", "General Public License", ("1", "2", "3")), ("LGPL", "Library General Public License", ("2",)),
                ("LGPL", "Lesser General Public License", ("2.1", "3")), ("AGPL", "Affero General Public License", ("3",)))

# Known licence texts and notices, by SPDX identifier.
KNOWN_TEXTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
     "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
     'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
     "the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     'and associated documentation files (the "Software"), to deal in the Software without restriction, including '
     "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
     "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
     "conditions: The above copyright notice and this permission notice shall be included in all copies or substantial "
     'portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
     "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
     "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
     "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
     "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE "
     'SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
     "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
     "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER "
     "IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
     "PERFORMANCE OF THIS SOFTWARE."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((f"BSD-{n}-Clause", BSD_START + "".join(mark + clause for mark, clause in zip(marks, BSD_CLAUSES[:n], strict=False)) + BSD_END.format(owner))
      for n in (2, 3) for marks in (("1. ", "2. ", "3. "), ("* ", "* ", "* ")) for owner in ("HOLDER", "HOLDERS", "OWNER")),
    *((f"{short}-{version if '.' in version else version + '.0'}-or-later", GNU_NOTICE.format(work, name, number))
      for short, name, versions in GNU_LICENSES for version in versions for work in ("program", "library", "file", "software")
      for number in {version, version if "." in version else version + ".0"}),
)


def known_texts() -> list[tuple[str, str]]:
    """KNOWN_TEXTS under their usual titles and the full texts, these also without what follows their terms."""
    titles = {"MIT": MIT_TITLES, "ISC": ISC_TITLES, "BSD-2-Clause": BSD_TITLES[2], "BSD-3-Clause": BSD_TITLES[3]}
    known = [(name, title + text) for name, text in KNOWN_TEXTS for title in (titles.get(name, ("",)) if len(text) > LONG_TEXT else ("",))]
    for file in files("tradehub.llm").joinpath("license_texts").iterdir():
        text, end = file.read_text("utf-8"), "END OF TERMS AND CONDITIONS"
        known += [(file.name.removesuffix(".txt"), text)]
        if end in text:
            terms = text[:text.index(end)]
            known += [(file.name.removesuffix(".txt"), part) for part in (terms, terms + end)]
    return known


def canonical(text: Column) -> Column:
    """One form for texts that differ in case, punctuation, copyright statements or equivalent spellings."""
    text = F.regexp_replace(text, COPYRIGHT, " ")
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    for found, meant in EQUIVALENT:
        text = F.regexp_replace(text, rf"\b{found}\b", meant)
    return F.trim(text)


def known_digests(spark: SparkSession) -> DataFrame:
    """(license, digest, wording) of the known texts; the wording is the canonical text of long ones, else null."""
    known = spark.createDataFrame(known_texts(), "license string, text string").select("license", canonical(F.col("text")).alias("text"))
    return known.select("license", F.sha2("text", 256).alias("digest"), F.when(F.length("text") >= LONG_TEXT, F.col("text")).alias("wording")).distinct()


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: its licences in order, and whether one of them is the whole text.

    A document that is a licence text has that licence only, whatever notices the text quotes.  Null and empty texts have no
    licence.  Repeated rows of an id are one document; a null id is one of its own.
    """
    marked = docs.select("doc_id", "text").where(F.col("text").rlike(f"(?i){MARKS}"))
    units = F.array_distinct(F.concat(F.array("text"), F.split("text", r"\n\s*\n"), F.split("text", "\n")))
    parts = (marked.select("doc_id", F.posexplode(units).alias("part", "unit"))
             .where(F.col("unit").rlike(f"(?i){MARKS}"))
             .select("doc_id", (F.col("part") == 0).alias("whole"), canonical(F.col("unit")).alias("words")))
    equal = parts.select("doc_id", "whole", F.sha2("words", 256).alias("digest")).join(known, "digest").select("doc_id", "whole", "license")
    wordings = known.where("wording is not null").select("license", "wording")
    held = parts.where(F.col("whole") & (F.length("words") > LONG_TEXT)).join(
        wordings, F.concat(F.lit(" "), "words", F.lit(" ")).contains(F.concat(F.lit(" "), "wording", F.lit(" "))))
    found = (equal.union(held.select("doc_id", F.lit(False), "license")).groupBy("doc_id")
             .agg(F.collect_set("license").alias("all"), F.collect_set(F.when(F.col("whole"), F.col("license"))).alias("own"))
             .select(F.col("doc_id").alias("found_in"), F.array_sort(F.when(F.size("own") > 0, F.col("own")).otherwise(F.col("all"))).alias("licenses"),
                     (F.size("own") > 0).alias("whole_text")))
    return docs.select("doc_id").distinct().join(found, F.col("doc_id").eqNullSafe(F.col("found_in")), "left").select(
        "doc_id", F.coalesce("licenses", F.expr("cast(array() as array<string>)")).alias("licenses"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences in every document."""
    return find_licenses(table(spark, data_dir, "documents"), written(known_digests(spark), "license-digests"))
