"""Column expressions for company-name and identifier text.

Every function takes and returns a ``Column`` and is built only from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlink.functions.stopwords import ENGLISH_STOP_WORDS

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Normalized identifier keys that mean "no identifier".
MISSING_KEY_TEXTS = ("", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(c: Column, use: Callable[[Column], Column]) -> Column:
    """``use(c)`` with ``c`` computed once per row, however often ``use`` reads it.

    Spark puts an expression in at every place that reads it; inside a lambda it would be
    computed anew for each element.
    """
    return F.transform(F.array(c), use).getItem(0)


def clean_text(c: Column | str) -> Column:
    """Lower-case (Unicode-aware), then strip leading and trailing spaces only."""
    return F.trim(F.lower(_col(c)))


def composite_key(first: Column | str, second: Column | str, separator: str = "", skip_missing: bool = False) -> Column:
    """Both parts trimmed, joined by ``separator`` and lower-cased.

    Null when a part is null, and with a separator also when one is empty.
    ``skip_missing`` joins the parts that are there, and is null without any.
    """
    parts = [F.trim(_col(first)), F.trim(_col(second))]
    if separator or skip_missing:
        parts = [F.nullif(p, F.lit("")) for p in parts]
    if skip_missing:
        return F.lower(F.nullif(F.concat_ws(separator, *parts), F.lit("")))
    return F.lower(F.concat(parts[0], F.lit(separator), parts[1]))


def normalize_key(c: Column | str) -> Column:
    """Identifier join key: every ASCII whitespace removed, lower-cased."""
    return F.lower(F.regexp_replace(_col(c).cast("string"), WHITESPACE_CLASS, ""))


def is_usable_key(key: Column | str) -> Column:
    """True for a normalized key that can drive an exact join: not null,
    not empty, not the text 'null' and not made only of zeros."""
    k = _col(key)
    return k.isNotNull() & ~k.isin(*MISSING_KEY_TEXTS) & ~k.rlike("^0+$")


def is_missing_value(c: Column | str) -> Column:
    """True when a scoring field carries no information: null, or empty or
    'null' once whitespace is removed and case is folded."""
    v = _col(c)
    return v.isNull() | normalize_key(v).isin(*MISSING_KEY_TEXTS)


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """Source and target letters for accent folding.

    Built from Unicode: every character whose canonical decomposition is an
    ASCII letter followed only by combining marks maps to that letter. The
    letter d with stroke has no decomposition and is added by hand.
    """
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        parts = unicodedata.normalize("NFD", ch)
        if (
            len(parts) > 1
            and parts[0].isascii()
            and parts[0].isalpha()
            and all(unicodedata.category(m) == "Mn" for m in parts[1:])
        ):
            src.append(ch)
            dst.append(parts[0])
    for ch, plain in (("đ", "d"), ("Đ", "D")):
        src.append(ch)
        dst.append(plain)
    return "".join(src), "".join(dst)


def fold_accents(c: Column | str) -> Column:
    """Trim spaces, lower-case, then replace accented Latin letters by plain ones."""
    src, dst = accent_table()
    return F.translate(F.lower(F.trim(_col(c))), src, dst)


def clean_name(folded: Column | str, stop_words: tuple[str, ...] | None = None) -> Column:
    """Matching core of a folded name: drop stop words (whole words split at
    whitespace), join the rest, keep only a-z and 0-9."""
    words = stop_words if stop_words is not None else ENGLISH_STOP_WORDS
    tokens = F.split(_col(folded), "\\s+")
    kept = F.filter(tokens, lambda w: ~w.isin(*words)) if words else tokens
    return F.regexp_replace(F.array_join(kept, ""), "[^a-z0-9]", "")


def name_bigrams(cleaned: Column | str) -> Column:
    """Sorted distinct two-character substrings at every position; empty
    when the text has fewer than two characters."""
    def grams(s: Column) -> Column:
        every = F.transform(F.sequence(F.lit(1), F.length(s) - 1), lambda i: F.substring(s, i, 2))
        return F.when(F.length(s) >= 2, F.sort_array(F.array_distinct(every))).otherwise(F.array().cast("array<string>"))

    return computed_once(_col(cleaned), grams)


def name_features(name: Column | str, stop_words: tuple[str, ...] | None = None) -> Column:
    """Bigram set of a raw company name: fold, clean, then split into bigrams."""
    return name_bigrams(clean_name(fold_accents(name), stop_words))


def jaccard_distance(a: Column | str, b: Column | str) -> Column:
    """1 - |a ∩ b| / |a ∪ b| of two distinct-element arrays."""
    inter = F.size(F.array_intersect(_col(a), _col(b)))
    union = F.size(_col(a)) + F.size(_col(b)) - inter
    return F.lit(1.0) - inter.cast("double") / union.cast("double")


def edit_similarity(a: Column | str, b: Column | str) -> Column:
    """One minus the edit distance as a share of the longer text; 0.0 without any text."""
    longest = F.nullif(F.greatest(F.length(_col(a)), F.length(_col(b))), F.lit(0))
    return F.coalesce(1 - F.levenshtein(_col(a), _col(b)) / longest, F.lit(0.0))


def digits_to_long(c: Column | str) -> Column:
    """Client or company number as an integer: all-digit text read as a
    number (leading zeros ignored), anything else null."""
    v = _col(c).cast("string")
    return F.when(v.rlike("^[0-9]+$"), v.try_cast("bigint"))


def parse_client_time(c: Column | str) -> Column:
    """Client version time from 'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DD' (midnight)
    or 'DD/MM/YYYY HH:MM'; null for any other form."""
    t = _col(c)
    return F.coalesce(
        F.when(
            t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
            F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
        ),
        F.when(
            t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
            F.try_to_timestamp(t, F.lit("yyyy-MM-dd")),
        ),
        F.when(
            t.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"),
            F.try_to_timestamp(t, F.lit("dd/MM/yyyy HH:mm")),
        ),
    )


def parse_iso_date(c: Column | str) -> Column:
    """Date from 'YYYY-MM-DD'; null for any other form or an impossible date."""
    t = _col(c)
    return F.when(
        t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"),
    )
