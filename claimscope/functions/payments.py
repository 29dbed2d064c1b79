"""Payment validity.

A payment counts as received when its status, with null read as the empty
string, is a substring of the ten-character text ``"received"`` -- double
quotes included. The test is case-sensitive and untrimmed, so ``received``,
``"received"``, ``rec`` and the empty status are valid, while ``notreceived``,
``Received`` and `` received`` are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECEIVED_TEXT = '"received"'


def is_invalid_payment(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return ~F.lit(RECEIVED_TEXT).contains(F.coalesce(s, F.lit("")))
