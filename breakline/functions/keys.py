"""Route keys and waybill normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from breakline.functions.names import SPACE_CLASS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_key(origin, partner) -> Column:
    """``origin-partner`` with a missing name as empty text: 'A-', '-B', '-'.

    Names are used as stored; a name that itself contains '-' is not escaped,
    so distinct pairs may build the same key (see ``route_key_collisions``).
    ``concat_ws`` is not used because it would drop the dash with a null side.
    """
    return F.concat(F.coalesce(_col(origin), F.lit("")), F.lit("-"), F.coalesce(_col(partner), F.lit("")))


def route_key_strict(origin, partner) -> Column:
    """Older key: ``origin-partner``, null when either name is null."""
    return F.concat(_col(origin), F.lit("-"), _col(partner))


def normalize_waybill(c) -> Column:
    """Waybill for matching: surrounding white space removed, upper case.

    Null stays null, so a missing waybill matches nothing.
    """
    return F.upper(F.regexp_replace(_col(c), rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$", ""))
