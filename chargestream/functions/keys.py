"""Keys of the keyed stores.

* user key   ``gid_sid_usid`` (texts kept exactly; a NULL part gives NULL, so
  distinct users never merge the way ``concat_ws`` would merge them);
* charge key ``gid_sid_usid.yyyy-MM-dd``;
* row key    ``H|<key>`` with ``H`` the non-negative Java string hash of the
  user key; the hash spreads rows of one user across store regions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargestream.functions.javahash import masked_java_hash


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_key(gid: Column | str, sid: Column | str, usid: Column | str) -> Column:
    return F.concat(_col(gid), F.lit("_"), _col(sid), F.lit("_"), _col(usid))


def charge_key(user: Column | str, day: Column | str) -> Column:
    return F.concat(_col(user), F.lit("."), _col(day))


def salted_row_key(hashed_text: Column | str, rest: Column | str | None = None) -> Column:
    """``H|rest`` with ``H`` = masked Java hash of ``hashed_text``; ``rest`` defaults to the hashed text."""
    hashed_text = _col(hashed_text)
    rest = hashed_text if rest is None else _col(rest)
    return F.concat(masked_java_hash(hashed_text).cast("string"), F.lit("|"), rest)


def user_part(row1: Column | str) -> Column:
    """Row key of a daily row up to its last ``.``: the user's row key ``H|gid_sid_usid``.

    A key without a ``.`` is returned whole.
    """
    row1 = _col(row1)
    cut = F.length(row1) - F.length(F.substring_index(row1, ".", -1)) - 1
    return F.when(F.instr(row1, ".") > 0, row1.substr(F.lit(1), cut)).otherwise(row1)
