"""Rating colour bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tavola.schemas import MISSING_TEXT, RATING_BANDS


def rating_colour(
    rating: Column | str,
    bands: list[tuple[float, float, str]] | None = None,
    widen: bool = False,
) -> Column:
    """Colour of a rating by closed bands, or NA outside every band.

    By default each bound is the 32-bit float nearest its decimal, so a stored
    2.4 falls in its band. With `widen=True` the 32-bit rating is widened to a
    64-bit float and compared with 64-bit bounds, as earlier versions of the
    summary did;
    then 1.9, 2.4, 3.4, 3.9 and 4.4 fall outside their bands.
    """
    r = F.col(rating) if isinstance(rating, str) else rating
    kind = "double" if widen else "float"
    value = r.cast(kind)
    out = None
    for lo, hi, label in bands or RATING_BANDS:
        test = value.between(F.lit(lo).cast(kind), F.lit(hi).cast(kind))
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    return out.otherwise(F.lit(MISSING_TEXT))
