"""Line-first cleaning: judge every line, remove those that fail, then judge what is left.

Line rules (a line is a ``\\n``-separated part of the text with at least one word):

* punctuation - a line of several words must end like a sentence, and punctuation or
  markup may not make up a large part of its characters (shouting, symbol noise);
* navigation - separators such as ``|`` between the words mark menus and link lists;
* boilerplate - short lines holding a stock phrase of web pages (cookies, sign-in, rights).

A document that loses too large a part of its characters with these lines is rejected.
Everything is computed by built-in functions on the row that holds the text: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space that separates words.
SPACES = r"\x20\x09-\x0D"
# Characters that may close a sentence, with quotes and brackets after them.
SENTENCE_END = r"[.!?:;…][\"'”’»)\]]*$"
# Words that only separate the entries of a menu.
SEPARATORS = ("|", "»", "›", ">", "•", "·", "/")
# Stock phrases of web page furniture, in the four languages of the corpus.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy",
    "enable javascript", "log in", "privacy policy", "read more", "sign in", "sign up",
    "subscribe to our newsletter", "terms of use",
    "alle rechte vorbehalten", "datenschutzerklärung", "impressum",
    "mentions légales", "politique de confidentialité", "tous droits réservés",
    "aviso legal", "política de privacidad", "todos los derechos reservados",
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def _repeated_window_words(grams: Column) -> Column:
    """Words covered by 3-word windows that occur twice or more, from the sorted windows."""
    return F.filter(grams, lambda g, i: (g["hash"] == F.get(grams, i + 1)["hash"])
                    | (g["hash"] == F.get(grams, i - 1)["hash"]))


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    ``n_repeat_words`` counts the words inside 3-word windows found at least twice in the
    text, first occurrence included.  Windows are compared by 64-bit hash.  A null text has
    no words and counts zero everywhere.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumn("_words", _words(text))
    n = F.size("_words")
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.struct(
        F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"),
        i.alias("at"))))
    counted = counted.withColumn("_grams", F.sort_array(windows))
    counted = counted.withColumn("_starts", F.sort_array(F.transform(
        _repeated_window_words(F.col("_grams")), lambda g: g["at"])))
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(
            F.lit(3), F.coalesce(F.get("_starts", i + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, width: total + width)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    counted = counted.withColumn("_lines", lines)
    return counted.select(
        *docs.columns,
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _line_passes(line: Column, long_line_words: int, max_mark_share: float,
                 max_separator_share: float, boilerplate_chars: int) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    spaces = F.regexp_count(line, F.lit(r"[\x20\x09-\x0D]+"))
    marks = F.regexp_count(line, F.lit(r"[^\p{L}\p{N}\x20\x09-\x0D]"))
    between = "|".join("\\" + s for s in SEPARATORS)
    separators = F.regexp_count(line, F.lit(rf"(?<![^\x20])(?:{between})(?![^\x20\x0D])"))
    stock = "|".join(BOILERPLATE)
    return (((spaces < long_line_words) | F.rtrim(line).rlike(SENTENCE_END))
            & (marks <= max_mark_share * F.length(line))
            & (separators <= max_separator_share * (spaces + 1))
            & ((F.length(line) > boilerplate_chars) | ~F.lower(line).rlike(stock)))


def clean_lines(docs: DataFrame, text_col: str = "text", long_line_words: int = 8,
                max_mark_share: float = 0.2, max_separator_share: float = 0.15,
                boilerplate_chars: int = 200, max_lost_share: float = 0.5) -> DataFrame:
    """``docs`` with ``clean_text``, ``lost_share`` and ``lines_kept``.

    ``clean_text`` holds the lines that pass, in order; ``lost_share`` is the part of the
    characters of lines with words that failing lines held.  ``lines_kept`` is false when it
    exceeds ``max_lost_share`` or when the text has no line with a word (null and empty texts).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = docs.withColumn("_lines", F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]")))
    judged = judged.withColumn("_passed", F.filter("_lines", lambda line: _line_passes(
        line, long_line_words, max_mark_share, max_separator_share, boilerplate_chars)))
    before = F.length(F.array_join("_lines", ""))
    after = F.length(F.array_join("_passed", ""))
    judged = judged.withColumn("lost_share", F.when(before > 0, 1 - after / before).otherwise(1.0))
    return judged.select(*docs.columns, F.array_join("_passed", "\n").alias("clean_text"),
                         "lost_share", (F.col("lost_share") <= max_lost_share).alias("lines_kept"))


def text_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: id, counts, ``base_failed`` and the verdict ``kept``.

    ``base_failed`` marks texts with too few words or too many repeated ones; ``kept`` is
    false for them, and otherwise the verdict of ``clean_lines``.  Repeated rows are judged
    alike, an empty table gives no rows, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    counted = clean_lines(text_counts(rows, "_text"), "_text")
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return counted.select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("lines_kept")).alias("kept"),
        "lost_share")
