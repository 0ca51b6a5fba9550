"""Recognise licences by the digest of their canonical text, with Spark SQL functions only.

Known licences come in many spellings.  Case, punctuation, white space, copyright lines
and equivalent spellings are levelled before hashing, so one digest stands for all of
them.  Other titles and passages that usually differ have digests of their own.  The digest of a whole document is looked up among those of full licence texts, and
those of its lines and paragraphs among those of the notices that name a licence.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Spellings that mean the same in a licence, after case and punctuation are levelled.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "organisations": "organizations", "acknowledgement": "acknowledgment",
    "favour": "favor", "merchantibility": "merchantability", "noninfringement": "non infringement",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders", "https": "http",
}
#: The clause on endorsement names the holder.
ENDORSER = (r"neither the name of (?:[^ ]+ ){1,20}?nor the names of (?:its |any )?contributors", "neither the name of the copyright holder nor the names of its contributors")
#: Titles of the short licences, which are copied under several.
TITLES = {
    "MIT": ["MIT License", "Expat License"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License', "FreeBSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License",
                     'BSD 3-Clause "New" or "Revised" License', "BSD License"],
}
#: Passages that differ between copies of one licence, with what else stands there.
FORMS = {
    # The appendix on how to apply the licence is often left out.
    r"(?s)\n *END OF TERMS AND CONDITIONS.*": ["", "\nEND OF TERMS AND CONDITIONS"],
    r"51 Franklin St.*?USA": ["59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"],
    # The clauses of the BSD licences may have bullets, and name other parties.
    r"(?m)^\d\. (?=Redistributions|Neither)": ["* "],
    r"COPYRIGHT\s+HOLDERS?\s+(AND|OR)\s+CONTRIBUTORS": [r"REGENTS \1 CONTRIBUTORS", r"AUTHOR \1 CONTRIBUTORS"],
}
#: What notices call each licence, by its SPDX identifier.  A GNU licence without a version is any of them.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "0BSD": ["the BSD Zero Clause License", "the Zero-Clause BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1", "the Mozilla Public License 1.1", "the MPL 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    "GPL-1.0-or-later": ["the GNU General Public License", "the GNU GPL", "the GPL"],
    "LGPL-2.0-or-later": ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"],
}
GNU = [("GPL", "General", "1.0"), ("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Library General", "2.0"),
       ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Notices in words of their own.
NOTICES = [
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    *(("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
       f"distributed with this file, You can obtain one at http://{site}mozilla.org/MPL/2.0/.") for site in ("", "www.")),
]
GNU_NOTICE = ("This {} is free software; you can redistribute it and/or modify it under the terms of the {} "
              "as published by the Free Software Foundation; {}")
THINGS = ("work", "project", "software", "program", "library", "file", "document")
HINT = r"(?i)licen[cs]|rights\s+reserved|(?:released|distributed)\s+under"
#: Ends of lines; "All rights reserved" is a line of its own also where it follows a copyright.
LINE_END = r"\n|(?i)(?=\ball\s+rights\s+reserved)"
#: A claim names a year or a holder.  Licences have the words in ``_GOES_ON`` after "copyright", where a line of theirs may begin.
_GOES_ON = (r"(?:also|and|are|disclaimers?|doctrines|holders?|if|in|interests?|laws?|licen[cs]es?|like|lines?|notices?|of|on|or|owners?|ownership|patent"
            r"|permission|statements?|those|treaty|the\s+(?:software|library|program))(?![\p{L}\p{N}])")
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(?:copyright[^\p{L}\p{N}\n]+(?!" + _GOES_ON + r")[\p{L}\p{N}][^\n]*"
                  r"|©[^\n]*|\(c\)[^\n]*\d{4}[^\n]*|all\s+rights\s+reserved[^\p{L}\p{N}\n]*)$")
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"


def usual_notices() -> list[tuple[str, str]]:
    """The licence and text of each notice: ``NOTICES``, and the usual phrases with each name of a licence."""
    named = [(k, name) for k, names in NAMES.items() for name in names]
    for short, long in CREATIVE_COMMONS.items():
        named += [(f"CC-{short}-4.0", name) for name in (f"CC {short} 4.0", *(f"{a} Creative Commons {long} 4.0 International License" for a in ("a", "the")))]
    found = list(NOTICES)
    for short, long, version in GNU:
        title, only, later = f"GNU {long} Public License", f"{short}-{version}-only", f"{short}-{version}-or-later"
        for v in sorted({version, version.removesuffix(".0")}):
            names = [f"the {n}{x}{v}" for n in (title, f"GNU {short}", short) for x in (", version ", " v", " ")] + [f"the {short}v{v}"]
            named += [(only, n) for n in names] + [(later, n + x) for n in names for x in (" or later", " or any later version")]
            for thing in THINGS:
                found += [(only, GNU_NOTICE.format(thing, title, f"version {v} of the License.")),
                          (later, GNU_NOTICE.format(thing, title, f"either version {v} of the License, or (at your option) any later version."))]
        found.append((only, f"SPDX-License-Identifier: {short}-{version}"))
    found += [(k, f"SPDX-License-Identifier: {k}") for k in sorted({k for k, _ in named})]
    starts = [f"{what}{how} under {terms}" for how in ("licensed", "released", "distributed") for terms in ("", "the terms of ")
              for what in ("", *(f"This {thing} is " for thing in THINGS))]
    return found + [(k, start + name + ".") for k, name in named for start in starts]


def without_claims(text: Column) -> Column:
    """The text in lower case, without copyright lines and lines that only reserve all rights."""
    low = F.lower(text)
    marked = low.contains("copyright") | low.contains("(c)") | low.contains("©") | low.contains("reserved")
    return F.when(~marked, low).otherwise(F.regexp_replace(low, COPYRIGHT_LINE, " "))


def canonical(text: Column) -> Column:
    """The text in lower case and usual spelling, as words with single spaces."""
    # Two spaces between words give each its own on both sides.
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, *(F.lit(f" {x.replace(' ', '  ')} ") for x in (spelling, usual)))
    return F.regexp_replace(F.trim(F.replace(words, F.lit("  "), F.lit(" "))), *map(F.lit, ENDORSER))


def digest(text: Column) -> Column:
    """SHA-256 of the canonical text; null where nothing is left of it."""
    return F.nullif(F.sha2(canonical(text).cast("binary"), 256), F.sha2(F.lit(b""), 256))


def notice_digest(text: Column) -> Column:
    """The digest of a notice, in which "2+" means "2 or later"."""
    return digest(F.regexp_replace(text, r"(?<=\d)\+", " or later"))


def usual_forms(name: str, text: str) -> set[str]:
    """The text of a licence in the forms in which it is usually copied: under each of its titles or none, and with each of ``FORMS``."""
    title, _, body = text.strip().partition("\n\n")
    bodies = {body}
    for pattern, others in FORMS.items():
        bodies |= {re.sub(pattern, other, b) for b in bodies for other in others}
    titles = {title, ""} | {start + t + end for t in TITLES.get(name, ()) for start in ("", "The ") for end in ("", f" ({name})", f" ({name.partition('-')[0]})")}
    return {f"{t}\n\n{b}" for t in titles for b in bodies}


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, notice, text): the full texts in this package, in all their usual forms, and the usual notices.

    The text of a GNU licence doesn't say whether later versions may be used, so it stands for its own version only.
    """
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8")
             for f in (resources.files(__package__) / "license_texts").iterdir() if f.name.endswith(".txt")}
    full = [(name, False, t) for name, text in texts.items() for t in (text, *sorted(usual_forms(name, text)))]
    return spark.createDataFrame(full + [(k, True, n) for k, n in usual_notices()], "license string, notice boolean, text string")


def find_licenses(docs: DataFrame, known: DataFrame, hint: str = HINT) -> DataFrame:
    """(doc_id, digest, license, notices) of each row of ``docs`` (doc_id, text).

    ``license`` is that whose text the whole document is, else null; ``notices`` are the
    licences that single lines or paragraphs name, in order.  Null and empty texts have
    neither.  Every known notice matches ``hint``, so other lines aren't hashed.
    """
    digests = known.select("license", "notice", F.when(F.col("notice"), notice_digest(F.col("text"))).otherwise(
        digest(without_claims(F.col("text")))).alias("of")).dropDuplicates(["notice", "of"])
    parts = F.array_union(F.split("text", LINE_END), F.split(without_claims(F.col("text")), PARAGRAPH_END))
    notices = docs.where(F.col("text").rlike(hint)).select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(parts).alias("part")).where(
        F.col("part").rlike(hint)).select("doc_id", "text_hash", notice_digest(F.col("part")).alias("digest")).join(
        digests.where("notice"), F.col("digest") == F.col("of")).groupBy(
        F.col("doc_id").alias("in_id"), F.col("text_hash").alias("in_text")).agg(F.sort_array(F.collect_set("license")).alias("notices"))
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), digest(without_claims(F.col("text"))).alias("digest")).join(
        digests.where("not notice"), F.col("digest") == F.col("of"), "left")
    return whole.join(notices, F.col("doc_id").eqNullSafe(F.col("in_id")) & (F.col("text_hash") == F.col("in_text")), "left").select(
        "doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is or names."""
    return find_licenses(read_table(spark, folder, "documents"), known_licenses(spark))
