"""Date columns of articles, always in the publisher's own offset.

Neither function goes through a Spark timestamp, so the session time zone plays no part:
``2023-12-10T23:30:00-0500`` is the 10th, not the 11th in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATE = "No date found"

# Full creation-time shape accepted for meta-tag pages: seconds precision and an explicit offset.
META_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_date(s: Column | str) -> Column:
    """``YYYY/MM/DD`` from a leading ``yyyy-MM-dd`` that names a real day; NULL otherwise."""
    head = F.substring(_col(s), 1, 10)
    valid = head.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(valid, F.date_format(F.try_to_date(head, "yyyy-MM-dd"), "yyyy/MM/dd"))


def meta_date(content: Column | str) -> Column:
    """Creation date of a meta-tag page.

    ``content`` is the ``content`` attribute of the first ``dateCreated`` meta tag (NULL when the
    tag or the attribute is missing, which gives the sentinel). A value of the strict shape that
    names a valid date and time gives ``YYYY/MM/DD``; anything else gives NULL, a reject.
    """
    c = _col(content)
    stamp = F.try_to_timestamp(F.substring(c, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    ok = c.rlike(META_DATE_SHAPE) & stamp.isNotNull()
    return F.when(c.isNull(), F.lit(NO_DATE)).when(
        ok, F.concat_ws("/", F.substring(c, 1, 4), F.substring(c, 6, 2), F.substring(c, 9, 2))
    )
