"""Licence scans by canonical digest, with DataFrame functions only.

Texts that differ in case, punctuation, spacing, copyright lines or spelling variants reduce to one
canonical text, whose digest is looked up among those of known licences. The unit is an entire text: a
document, or one paragraph line of it that states a licence by itself.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same in licence texts, variant first.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub licence": "sublicense", "sub license": "sublicense",
    "copyright holder": "copyright owner", "organisation": "organization", "acknowledgement": "acknowledgment",
    "favour": "favor", "non commercial": "noncommercial", "per cent": "percent", "merchantability": "merchantibility",
    "https": "http", "v2": "version 2", "v3": "version 3",
}
#: Short licence texts and the notices by which documents are put under longer ones.
KNOWN_LICENCES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO "
             "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR "
             "BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING "
             "FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, "
             "ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
]
#: Headings under which the short licences are found, or none.
TITLES = {
    "MIT": ["MIT", "MIT License", "The MIT License", "MIT License (MIT)", "The MIT License (MIT)"],
    "ISC": ["ISC", "ISC License", "The ISC License", "ISC License (ISC)"],
    "0BSD": ["0BSD", "BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD License", "The BSD License", "BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD License", "The BSD License", "BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License"],
    "Zlib": ["zlib License", "The zlib License"],
}
#: What follows in longer licences is advice on their use, which many copies leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Lines that name the holder. Wrapped sentences of licences may begin with the same words, and go on as listed.
COPYRIGHT_LINE = (
    r"^\s*(?:copyright(?![-\w,.;\"”)]|\s*$|\W+(?:holders?|owners?|ownership|notices?|interests?|licen[cs]es?|laws?|treaty|"
    r"doctrines|permission|disclaimer|statement|line|patent|resulting|and|on|also|are|if|those|the (?:software|library))\b)"
    r"|\(c\)(?!\s+(?:you must|under patent|the licenses)\b)|©|all rights reserved\.?\s*$)")
#: The holder's name within the terms of a BSD licence.
HOLDER_NAME = r" neither the names? of .{1,200}? nor the names of "


def known_licences() -> list[tuple[str, str]]:
    """``licence, text`` of the short texts above and of the full ones in ``licence_texts``, in their usual forms.

    A file is named by its licence, with a suffix after ``_`` where a licence has several wordings.
    """
    texts = [(re.split(r"_|\.txt$", file.name)[0], file.read_text(encoding="utf-8"))
             for file in resources.files(__package__).joinpath("licence_texts").iterdir()]
    forms = set(KNOWN_LICENCES)
    for licence, text in KNOWN_LICENCES + texts:
        terms, end, _ = text.partition(END_OF_TERMS)
        forms |= {(licence, text), (licence, terms), (licence, terms + end)}
        if licence in TITLES and "\n" in text:
            bodies = [text, re.sub(r"(?m)^\s*\d\. ", "", text)]  # items may have bullets instead of numbers
            forms |= {(licence, f"{title}\n{body}") for title in ["", *TITLES[licence]] for body in bodies}
    return sorted(forms)


def plain_lines(text: Column) -> Column:
    """Each line's words in lower case, one space apart; copyright lines are left empty."""
    return F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), "\n"), lambda line: F.when(
        line.rlike(COPYRIGHT_LINE), "").otherwise(F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))))


def digest(plain: Column) -> Column:
    """SHA-256 of plain words once variant spellings and holders' names are replaced by the usual ones."""
    plain = F.concat(F.lit(" "), plain, F.lit(" "))
    for variant, usual in EQUIVALENT_SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {variant} "), F.lit(f" {usual} "))
    plain = F.regexp_replace(plain, HOLDER_NAME, " neither the name of the copyright owner nor the names of ")
    return F.coalesce(F.sha2(plain, 256), F.lit(""))


def whole(lines: Column) -> Column:
    """The plain words of all lines as one text."""
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences stated by whole documents or by whole lines of them.

    ``known`` has ``licence, text``. Returns ``id, licence, whole_text, n_lines`` per document and licence
    found: whether the entire document is that licence, and how many of its lines are. Documents
    without a licence, null and empty texts return no row; repeated rows add up under their id.
    """
    digests = known.select("licence", whole(plain_lines(F.col("text"))).alias("plain")).where("plain <> ''") \
        .select("licence", digest(F.col("plain")).alias("digest")).distinct()
    lines = docs.select(F.col(id_col), plain_lines(F.col(text_col).cast("string")).alias("lines"))
    unit = lambda entire, plain: F.struct(F.lit(entire).alias("whole"), plain.alias("plain"))
    units = lines.select(id_col, F.explode(F.concat(
        F.array(unit(True, whole(F.col("lines")))),
        F.transform("lines", lambda line: unit(False, line)))).alias("unit")).where("unit.plain <> ''")
    found = units.select(id_col, "unit.whole", digest(F.col("unit.plain")).alias("digest")).join(digests, "digest")
    return found.groupBy(id_col, "licence").agg(
        F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))
