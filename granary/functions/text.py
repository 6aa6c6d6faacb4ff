"""Column expressions for segmented text lines and keyword term lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between a segmented line's words and its category.
CATEGORY_MARKER = "##@@##"

# Runs of these characters separate the words of a segmented line.
WHITESPACE_RUN = "[ \\t\\n\\r]+"

# A plain decimal number, as found after the '_' of a term_weight piece.
DECIMAL = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_before_marker(line) -> Column:
    """The text before the first category marker, or the whole line without one."""
    return F.substring_index(_col(line), CATEGORY_MARKER, 1)


def category_after_marker(line) -> Column:
    """The trimmed text after the first category marker, null without one."""
    line = _col(line)
    pos = F.instr(line, CATEGORY_MARKER)
    after = F.substring(line, pos + len(CATEGORY_MARKER), F.lit(1 << 30))
    return F.when(pos > 0, F.trim(after))


def words_of(text) -> Column:
    """Words split on runs of white space, empty tokens dropped, case kept."""
    return F.filter(F.split(_col(text), WHITESPACE_RUN), lambda w: w != "")


def line_words(line) -> Column:
    """Words of a segmented line: its text before the marker, split on white space."""
    return words_of(text_before_marker(line))


def term_pieces(word) -> Column:
    """Non-empty pieces of a ``term_weight,term_weight,...`` list."""
    return F.filter(F.split(_col(word), ","), lambda p: p != "")


def piece_term(piece: Column) -> Column:
    """The trimmed text before a piece's last '_' (the whole piece without one)."""
    cut = F.locate("_", F.reverse(piece))
    head = F.substring(piece, F.lit(1), F.length(piece) - cut)
    return F.trim(F.when(cut > 0, head).otherwise(piece))


def piece_weight(piece: Column) -> Column:
    """The decimal after a piece's last '_'; null without one or when it is not a number."""
    cut = F.locate("_", F.reverse(piece))
    tail = F.trim(F.reverse(F.substring_index(F.reverse(piece), "_", 1)))
    return F.when((cut > 0) & tail.rlike(DECIMAL), tail.cast("double"))
