"""Licence detection by canonical digest.

Two copies of a licence differ in case, punctuation, line breaks, spelling and the names in
their copyright lines.  Canonical text removes these differences, so that entire texts can be
looked up by digest in a hash join with the known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdq.llm.license_texts import LICENSE_TEXTS
from sparkdq.sources.storage import stored

# Spellings that mean the same in a licence, as (pattern, canonical form).
SPELLINGS = (
    ("licence", "license"), ("sublicence", "sublicense"), ("organisation", "organization"),
    ("recognise", "recognize"), ("authoris", "authoriz"), ("favour", "favor"),
    ("merchantibility", "merchantability"), ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"), ("https", "http"),
)
# Words that follow "copyright" or an item "(c)" where a licence speaks of it in a sentence.
_IN_SENTENCE = (
    "all|also|and|are|disclaimers?|doctrines|if|in|including|interests?|is|laws?|licenses?|like|line|"
    "more|notices?|of|on|or|owners?|ownership|holders?|patent|permission|representations|resulting|"
    "statements?|the (?:software|library|program)|then|those|treaty|under|you"
)
# A line that names who holds the rights, and the reservation of rights below it.  The GPL shows
# a copyright statement in the middle of a line, after "version 69,".
STATEMENT = (r"(?m)^[\W_]*(?:copyright\b|\(c\)|©)(?<!version 69,[\W_]{1,60}copyright)"
             r"(?<!version 69,[\W_]{1,60}copyright[\W_]{1,60}\(c\))"
             r"(?![\W_]*(?:" + _IN_SENTENCE + r")\b)[^\n]*$"
             r"(?:\s*all rights reserved\W*$)?")
# Names of licences that stand above their text or are left out.
HEADING = (r"^(?:the )?(?:mit|isc|zlib|(?:(?:new|modified|simplified|revised) )?bsd(?: [23] clause)?) license"
           r"(?: (?:mit|isc|zlib|bsd))? (?=permission|redistribution|this software)")
# Whose name may not be used in advertising: BSD licences put their own organization here.
ENDORSERS = r"neither the names? of .{1,200}? nor the"


def canonical(text: Column) -> Column:
    """Lower-case words of a text without heading and copyright lines, in one canonical spelling."""
    body = F.regexp_replace(F.lower(text), STATEMENT, " ")
    words = F.trim(F.regexp_replace(body, r"[^\p{L}\p{N}]+", " "))
    for found, spelling in SPELLINGS:
        words = F.replace(words, F.lit(found), F.lit(spelling))
    words = F.regexp_replace(words, HEADING, "")
    return F.regexp_replace(words, ENDORSERS, "neither the name of the copyright holder nor the")


def known_licenses(texts: DataFrame) -> DataFrame:
    """``license_digest, license_id`` from rows of (license_id, text)."""
    return texts.select(F.sha2(canonical(F.col("text")), 256).alias("license_digest"),
                        "license_id").distinct()


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, license_id, notices``.

    ``license_id`` is set when the entire text is a known licence or notice (the first
    identifier in alphabetical order if several have the same text).  ``notices`` lists the
    licences whose entire text is the document or one of its lines, as in page footers; it is
    empty when there is none.  ``known`` takes the place of the built-in licences; it
    must be a list that fits into memory, as any catalogue of licences does.

    Null, empty and punctuation-only texts match nothing.  Rows that repeat an id share
    their result, other columns are ignored, and an empty table gives no rows.
    """
    if known is None:
        known = known_licenses(docs.sparkSession.createDataFrame(
            LICENSE_TEXTS, "license_id string, text string"))
    entries = known.filter(F.col("license_digest") != F.sha2(F.lit(""), 256)).groupBy(
        "license_digest").agg(F.min("license_id").alias("found"))
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(
        F.lit(False).alias("entire"), line.alias("text")))
    parts = rows.select("_id", F.inline(F.array_append(
        lines, F.struct(F.lit(True).alias("entire"), F.col("text")))))
    matches = (parts.select("_id", "entire", F.sha2(canonical(F.col("text")), 256)
                            .alias("license_digest"))
               .join(entries, "license_digest")
               .groupBy("_id").agg(F.min(F.when(F.col("entire"), F.col("found"))).alias("license_id"),
                                   F.array_sort(F.collect_set("found")).alias("notices")))
    found = stored(matches, "license-matches").withColumnRenamed("_id", "matched")
    return (rows.select("_id").join(found, F.col("_id").eqNullSafe(F.col("matched")), "left")
            .select(F.col("_id").alias(id_col), "license_id",
                    F.coalesce("notices", F.expr("cast(array() as array<string>)")).alias("notices")))
