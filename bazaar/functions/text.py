"""Text clean-up expressions.

Raw deliveries pad codes with spaces or tabs and vary their case
(``' view '``, ``'view\\t'``, ``'View'``).  ``norm_code`` maps all of these to one
value.  ``collapse_space`` folds runs of white space, including the no-break
space, to one space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of codes: space, tab, newline, carriage
# return, form feed and vertical tab.
EDGE_SPACE = " \t\n\r\f\u000b"

# Java regular expression for one run of white space: the ASCII white space
# characters plus the no-break space U+00A0.
SPACE_RUN = "[ \\t\\n\\r\\f\\u000B\\u00A0]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE))


def norm_code(c) -> Column:
    """Trimmed and lower-cased code value; null stays null."""
    return F.lower(strip_edges(c))


def collapse_space(c) -> Column:
    """Replace every run of white space by one space and trim the ends."""
    return F.btrim(F.regexp_replace(_col(c), SPACE_RUN, " "), F.lit(" "))


def norm_text(c) -> Column:
    """Lower-cased text with white space folded, for comparing bodies."""
    return collapse_space(F.lower(_col(c)))
