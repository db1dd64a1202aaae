"""Finding known licences by the digest of a canonical form of their text.

Two copies of a licence differ in case, punctuation, line breaks, spelling, the title and the lines
that name the copyright holder. The canonical form drops all of these, so that equal digests mean
the same licence, and one hash join finds them.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that licences use in place of the second one.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "favour": "favor",
    "whilst": "while",
    "https ": "http ",
}

#: A line that names a year or holder of the copyright; not one of the terms, such as "copyright notice and ...".
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}(©\n]*(?:©|\([cC]\)(?:\W*(?:19|20)\d\d|(?: +\p{Lu}[\p{L}.,]*){1,5} *$)"
    r"|(?i:copyright)(?: *(?:\([cC]\)|©|[:,\[<{])| +(?:(?:19|20)\d\d|by )| +(?!Holder|Owner|Notice|Licen)\p{Lu}(?:\p{Ll}|\.))).*$"
)
#: What may stand before the terms of the short licences, in canonical form.
TITLE = r"^(?:(?:[a-z0-9]+ ){1,8}?license (?:(?:mit|isc|expat|bsd) )?)?(?:all rights reserved )?(?=permission |redistribution )"
#: Full texts, each in a file named by its identifier.
TEXTS = Path(__file__).with_name("licence_texts")

#: Standard notices and short licences: (identifier, text).
KNOWN_LICENCES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This work is licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    ),
]


def canonical_digest(text: Column) -> Column:
    """The MD5 of a text's canonical form: words in lower case, one space apart, without title
    and copyright lines. Null for a text without a word besides those."""
    words = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    words = F.trim(F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "))
    for old, new in SPELLINGS.items():
        words = F.replace(words, F.lit(old), F.lit(new))
    words = F.regexp_replace(words, TITLE, "")
    return F.md5(F.nullif(words, F.lit("")))


def known_licences() -> list[tuple[str, str]]:
    """KNOWN_LICENCES and the full texts; those with an appendix on how to apply them also without it."""
    found = list(KNOWN_LICENCES)
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        found += [(path.stem, x) for x in ([text, terms, terms + end] if end else [text])]
    return found


def scan_licences(docs: DataFrame, licences: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: doc_id, licence (that the whole text is, or null) and notices (the sorted
    identifiers that single lines match, or an empty array).

    ``licences`` (licence, text) defaults to known_licences(); a text that belongs to several has the
    first by name. A null or empty text matches nothing; repeated rows get the same result each.
    """
    spark = docs.sparkSession
    if licences is None:
        licences = spark.createDataFrame(known_licences(), "licence string, text string")
    known = licences.select("licence", canonical_digest(F.col("text")).alias("digest")).filter("digest is not null")
    known = known.groupBy("digest").agg(F.min("licence").alias("licence"))
    body = F.col(f"`{text}`")
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(body).alias("content"), body.alias("text"))

    lines = rows.select("content", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    notices = lines.select("content", canonical_digest(F.col("line")).alias("digest")).join(known, "digest")
    notices = notices.groupBy("content").agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    whole = rows.select("doc_id", "content", canonical_digest(F.col("text")).alias("digest")).join(known, "digest", "left")
    found = whole.join(notices, "content", "left")
    return found.select("doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
