"""Word counting shared by the text jobs.

A word is a run of characters other than the six ASCII blanks (space, tab,
newline, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = "[ \\t-\\r]+"


def count_words(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    pieces = F.size(F.split(text, BLANKS))
    # A text that starts or ends with a blank, or is empty, yields an empty piece there.
    edges = F.when(text.rlike("^[ \\t-\\r]"), 1).otherwise(0) + F.when(text.rlike("[ \\t-\\r]\\z"), 1).otherwise(0)
    blank = ~text.rlike("[^ \\t-\\r]")
    return F.when(text.isNull() | blank, F.lit(0)).otherwise(pieces - edges).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """The text up to and including its ``count``-th word, blanks between them kept as they are."""
    lead = F.when(text.rlike("^[ \\t-\\r]"), 1).otherwise(0)
    pieces = F.split(text, BLANKS, (count + lead + 1).cast("int"))
    rest = F.when(F.size(pieces) > count + lead, F.length(F.element_at(pieces, -1))).otherwise(0)
    kept = F.regexp_replace(F.substring(text, F.lit(1), F.length(text) - rest), "[ \\t-\\r]+\\z", "")
    return F.when(count <= 0, F.lit("")).otherwise(kept)
