"""Recognise licence texts and notices by the digest of their canonical form.

Texts are compared after removing what does not change a licence: case,
punctuation, white space, copyright lines, and spellings that mean the same.
The digest of a whole document is looked up among those of known licences, and
the digest of each of its lines among those of known notices, by hash joins.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal in licence texts.
SAME_SPELLING = (
    ("acknowledgement", "acknowledgment"),
    ("authorisation", "authorization"),
    ("copyright owner", "copyright holder"),
    ("favour", "favor"),
    ("fulfilment", "fulfillment"),
    ("https", "http"),
    ("licence", "license"),
    ("merchantibility", "merchantability"),
    ("non commercial", "noncommercial"),
    ("organisation", "organization"),
    ("per cent", "percent"),
    ("sub license", "sublicense"),
    ("while", "whilst"),
)

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "all-rights-reserved": "All rights reserved.",
}

#: Further entire texts, in files named by their licence.
TEXT_FOLDER = Path(__file__).parent / "license_texts"

LICENSES = {
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
} | {file.stem: file.read_text(encoding="utf-8") for file in sorted(TEXT_FOLDER.glob("*.txt"))}

#: Words that follow "copyright" in running text, where a notice has a sign, a year or a name.
_RUNNING = (
    "also|and|are|disclaimer|doctrines|holders?|if|in|interests?|is|laws?|licenses?|like|line|notices?|of|on|or|owner|owners|ownership"
    "|patent|permission|resulting|rights?|statement|the|those|to|treaty"
)
_COPYRIGHT = rf"^ ?(?:copyright(?! (?:{_RUNNING})\b)(?: .*\b(?:c|©|\d{{4}})(?: .*)?|(?: \S+){{1,8}})|(?:c|©) (?!f r ).*\b\d{{4}}\b.*|(?:the )?mit license|all rights reserved)?$"


def _one_spelling(text: Column) -> Column:
    for one, other in SAME_SPELLING:
        text = F.replace(text, F.lit(one), F.lit(other))
    return text


def canonical_line(line: Column) -> Column:
    """A line in lower case, with single blanks for punctuation and white space, in one spelling."""
    return F.trim(_one_spelling(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}©]+", " ")))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), canonical_line)


def canonical_text(lines: Column) -> Column:
    """Canonical lines as one text, without copyright lines; null if nothing is left."""
    kept = F.filter(lines, lambda line: ~line.rlike(_COPYRIGHT))
    # Once more, for spellings of two words with a line break between them.
    return F.nullif(_one_spelling(F.array_join(kept, " ")), F.lit(""))


def known_texts(spark: SparkSession, texts: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(sorted(texts.items()), "license string, text string")


def scan_licenses(
    docs: DataFrame, licenses: DataFrame, notices: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: the licence that its entire text is, or null, and the sorted licences that its lines name.

    ``licenses`` and ``notices`` have columns license and text. Null and empty
    texts match nothing. Rows with the same id share their notices.
    """
    whole = licenses.select(F.col("license"), _digest(canonical_text(_lines(F.col("text")))).alias("digest"))
    whole = whole.dropna().groupBy("digest").agg(F.min("license").alias("license"))
    line = notices.select(F.col("license"), canonical_line(F.col("text")).alias("line")).dropna()
    sizes = [r["n"] for r in line.select(F.length("line").alias("n")).distinct().collect()]  # of the notices, not the documents
    source = docs.select(F.col(doc_id).alias("id"), _lines(F.col(text)).alias("lines"))
    named = (
        source.select("id", F.explode(F.filter("lines", lambda x: F.length(x).isin(sizes))).alias("line"))
        .select("id", _digest(F.col("line")).alias("digest"))
        .join(line.select("license", _digest(F.col("line")).alias("digest")), "digest")
        .groupBy("id").agg(F.array_sort(F.collect_set("license")).alias("notices"))
    )
    found = source.select("id", _digest(canonical_text(F.col("lines"))).alias("digest")).join(whole, "digest", "left")
    return found.join(named.withColumnRenamed("id", "named"), F.col("id").eqNullSafe(F.col("named")), "left").select(
        F.col("id").alias(doc_id), "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
