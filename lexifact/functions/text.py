"""Text expressions: line splitting, tokenization, category labels and the hashing trick.

Everything here is a Catalyst expression, so it runs inside the JVM next to the scan and can be
combined freely with filters and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate tokens (space, tab, LF, CR, vertical tab,
# form feed), written as Java regex escapes. Other Unicode spaces are not separators.
WHITESPACE = " \\t\\n\\r\\x0B\\f"
# Characters a token may keep: ASCII letters, digits and underscore.
WORD_CHARS = "A-Za-z0-9_"
# Category codes: every run of word characters that ends in CAT at a word boundary.
CAT_PATTERN = "[A-Za-z0-9_]*CAT(?![A-Za-z0-9_])"

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_tab_split(line: str | Column) -> tuple[Column, Column, Column]:
    """Split a ``labels<TAB>body`` line at its first tab.

    Returns ``(has_tab, label_field, body)``. Later tabs stay in the body; both parts are kept
    byte-exact. ``body`` is NULL when the line has no tab (``get`` tolerates the missing part
    where ANSI array indexing would raise).
    """
    line = _col(line)
    has_tab = F.instr(line, "\t") > 0
    label_field = F.substring_index(line, "\t", 1)
    body = F.get(F.split(line, "\t", 2), 1)
    return has_tab, label_field, body


def tokenize(text: str | Column) -> Column:
    """Word tokens of a text, in order, repeats kept.

    The rule: split on ASCII whitespace, delete every character outside ``[A-Za-z0-9_]``, drop
    empty pieces. Deleting first and then extracting maximal runs of word characters gives the
    same list, so ``re-use`` becomes ``reuse`` and ``cafe`` with an accent becomes ``caf``. A
    NULL text has no tokens.
    """
    kept = F.regexp_replace(F.coalesce(_col(text), F.lit("")), f"[^{WORD_CHARS}{WHITESPACE}]", "")
    return F.regexp_extract_all(kept, F.lit(f"[{WORD_CHARS}]+"), 0)


def cat_labels(label_field: str | Column, pattern: str = CAT_PATTERN) -> Column:
    """Every match of the category pattern in a label field, in order, repeats kept."""
    return F.regexp_extract_all(F.coalesce(_col(label_field), F.lit("")), F.lit(pattern), 0)


def java_string_hash(token: str | Column) -> Column:
    """Java's ``String.hashCode`` of an ASCII token as a signed 32-bit value (bigint column).

    ``h = sum(code(c_i) * 31^(n-1-i))`` wrapped to 32 bits. The fold runs on a 64-bit value kept
    below 2^32, so it never overflows under ANSI arithmetic; the signed wrap
    ``pmod(u + 2^31, 2^32) - 2^31`` references the fold once, so it is evaluated once per token.
    """
    token = _col(token)
    unsigned = F.aggregate(
        F.split(token, ""),
        F.lit(0).cast("long"),
        lambda acc, ch: (acc * 31 + F.ascii(ch)) % F.lit(_TWO_32),
    )
    return F.pmod(unsigned + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)


def bucket_of(token: str | Column, num_buckets: int | Column) -> Column:
    """Hashing-trick bucket of a token: ``abs(h % N)`` with a truncating remainder (int column).

    The result is declared non-null (a token always has a bucket), so joins on it need no
    inferred not-null filter that would evaluate the hash a second time.
    """
    n = num_buckets if isinstance(num_buckets, Column) else F.lit(int(num_buckets))
    return F.coalesce(F.abs(java_string_hash(token) % n.cast("long")).cast("int"), F.lit(0))
