"""Tokenizing text lines.

A line is split at every single space (U+0020): ``s`` spaces give ``s + 1``
tokens, so doubled, leading or trailing spaces and empty lines yield the empty
token, which counts. Case, punctuation, tabs and Unicode form are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column | str) -> Column:
    """Array of the line's tokens, empty tokens kept."""
    c = F.col(line) if isinstance(line, str) else line
    # The pattern is a single literal space; limit -1 keeps trailing empties.
    return F.split(c, " ", -1)
