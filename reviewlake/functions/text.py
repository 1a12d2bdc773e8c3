"""Unicode-aware text handling for Vietnamese and English comments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separator control characters.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
WHITESPACE = f"[{_WHITESPACE_CHARS}]"

# Include combining marks so that decomposed accents do not split a word.
WORD = r"[\p{L}\p{M}]+"
WORD_OR_NUMBER = r"[\p{L}\p{M}\p{Nd}]+"


def strip_whitespace(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` only removes plain spaces."""
    trailing = rf"(?<!{WHITESPACE}){WHITESPACE}++\z"
    return F.regexp_replace(text, rf"\A{WHITESPACE}++|{trailing}", "")


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(f"[^{_WHITESPACE_CHARS}]")


def fold(text: Column) -> Column:
    """Lowercase and NFC-normalize ``text`` so that equivalent strings compare equal.

    This calls the ICU library that ships with Spark. Spark treats the call as
    non-deterministic, so select it as a separate column, after any filters.
    """
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("compose"),
        F.lower(text),
        F.lit(False),
    )
    return F.when(text.isNotNull(), normalized)


def words(text: Column, pattern: str = WORD) -> Column:
    """Tokenize ``text`` into an ordered array of words; null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def mentions(text: Column, phrase: Column) -> Column:
    """Return whether ``text`` contains the literal ``phrase`` with no adjacent letters."""
    escaped_phrase = F.regexp_replace(phrase, r"\p{Punct}", r"\\$0")
    pattern = F.concat(F.lit(r"(?:\A|\P{L})"), escaped_phrase, F.lit(r"(?!\p{L})"))
    return F.contains(text, phrase) & F.regexp_like(text, pattern)


def non_blank_lines(text: Column) -> Column:
    """Split ``text`` on LF, CR or CRLF and drop blank lines."""
    return F.filter(F.split(text, r"[\r\n]+"), lambda line: ~is_blank(line))


def on_one_line(text: Column) -> Column:
    """Replace each run of line breaks with one space."""
    return F.regexp_replace(text, r"[\r\n]+", " ")
