"""Recognising licences by the digest of their canonical text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.license_digests import FULL_TEXTS
from courtside.llm.tables import read_table

#: Words and spellings that mean the same in licences, from the matching guidelines for licence lists.
EQUIVALENT = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "non commercial": "noncommercial",
              "copyright owner": "copyright holder", "copyright owners": "copyright holders", "merchantibility": "merchantability",
              "favour": "favor", "fulfil": "fulfill", "organisation": "organization", "programme": "program",
              "while": "whilst", "v2 0": "version 2 0", "version 3": "v3", "https": "http"}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

#: SPDX identifiers with the licence texts and the notices that name them in full.
KNOWN = [
    ("MIT", "MIT License\n" + _MIT), ("MIT", _MIT), ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."), ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", "ISC License\n" + _ISC), ("ISC", _ISC), ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", _APACHE_HEADER), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."), ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]


def canonical(line: Column) -> Column:
    """A line in canonical form: lower case, single spaces for punctuation, one spelling; nothing for a copyright line."""
    words = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}©]+", " "))
    spelled = F.concat(F.lit(" "), words, F.lit(" "))
    for other, usual in EQUIVALENT.items():
        spelled = F.replace(spelled, F.lit(f" {other} "), F.lit(f" {usual} "))
    notice = words.rlike(r"^(©|copyright (©|c |\d)|c (copyright|\d{4}\b)|all rights reserved)")
    return F.when(notice, F.lit("")).otherwise(F.trim(spelled))


def text_digests(texts: DataFrame, key: str) -> DataFrame:
    """(key, line, digest) of every text: the entire text as line 0, and each line that isn't empty from 1 on.

    A line such as "Copyright Jane Doe" looks like one that a licence's own sentence was wrapped into.  So a text with
    lines that start with "copyright" has the digest of the text without the first run of them too, as line -1.
    """
    lines = (texts.select(key, F.transform(F.split(F.col("text").cast("string"), "\r?\n"), canonical).alias("lines"))
             .withColumn("filled", F.filter("lines", lambda x: x != "")))
    size, owner = F.size("filled"), F.array_position(F.transform("filled", _names_owner), True).cast("int")
    rest = F.slice("filled", F.greatest(owner, F.lit(1)), size)
    after = F.array_position(F.transform(rest, lambda x: ~_names_owner(x)), True).cast("int")
    unowned = F.concat(F.slice("filled", 1, F.greatest(owner - 1, F.lit(0))),
                       F.slice(rest, F.when(after > 0, after).otherwise(size + 1), size))
    entire = F.array(F.when(owner > 0, F.array_join(unowned, " ")), F.array_join("filled", " "))
    return (lines.select(key, F.posexplode(F.concat(entire, F.col("lines"))).alias("place", "canonical"))
            .where("canonical <> ''").select(key, (F.col("place") - 1).alias("line"), F.sha2("canonical", 256).alias("digest")))


def _names_owner(line: Column) -> Column:
    return line.startswith("copyright ")


def known_digests(spark: SparkSession, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """Licences and digests: those of the texts in ``known``, and of the long licences kept as digests only."""
    texts = spark.createDataFrame(known, "license string, text string")
    return (text_digests(texts, "license").where("line = 0").select("license", "digest")
            .unionByName(spark.createDataFrame(FULL_TEXTS, "license string, digest string")).distinct())


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences that a document consists of or states in a line of its own.

    Entire texts are looked up by the digest of their canonical form, so case, punctuation, line breaks, copyright
    lines and equivalent spellings don't matter, but any other change does.  Returns ``doc_id``, ``license`` and
    ``line``: 0 if it is the entire text, else the line's number.  Null and empty texts state nothing, and
    repeated rows repeat their results.
    """
    return (text_digests(docs, "doc_id").join(known, "digest")
            .select("doc_id", "license", F.greatest("line", F.lit(0)).alias("line")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in the whole ``documents`` table."""
    return find_licenses(read_table(spark, folder, "documents"), known_digests(spark))
