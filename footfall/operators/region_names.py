"""Which known region an unknown one most likely means."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from footfall.functions.routing import KNOWN_REGIONS

MAX_DISTANCE = 2

# Capitals that look like Latin ones: Cyrillic A, IE, EN, O, TE and DZE, Greek ALPHA, EPSILON, ETA, NU, OMICRON and TAU.
LOOK_ALIKES = str.maketrans(
    "\u0410\u0415\u041d\u041e\u0422\u0405" "\u0391\u0395\u0397\u039d\u039f\u03a4", "AEHOTS" "AEHNOT"
)


def even_out(region: str) -> str:
    """The letters of a region's name in plain capitals, without accents."""
    decomposed = unicodedata.normalize("NFKD", region)
    plain = "".join(c for c in decomposed if not unicodedata.combining(c)).upper().translate(LOOK_ALIKES)
    return "".join(c for c in plain if c.isalpha())


@F.pandas_udf(StringType())
def evened_out(regions: pd.Series) -> pd.Series:
    return regions.map(even_out)


def likely_regions(regions: DataFrame) -> DataFrame:
    """The known region nearest to each ``region``, and its distance.

    The distance counts single letters to insert, delete or replace after spelling is
    evened out. Both columns are null if it is above two, or if
    two regions are equally near. Python sees each distinct region once.
    """
    spelled = regions.select("region").distinct().withColumn("letters", evened_out("region"))
    distances = F.array(
        *(F.struct(F.levenshtein("letters", F.lit(known.upper())).alias("distance"), F.lit(known).alias("name")) for known in KNOWN_REGIONS)
    )
    near = spelled.select("region", F.sort_array(distances).alias("near"))
    first, second = F.get("near", 0), F.get("near", 1)
    clear = (first["distance"] <= MAX_DISTANCE) & (first["distance"] < second["distance"])
    return near.select("region", F.when(clear, first["name"]).alias("likely_region"), F.when(clear, first["distance"]).alias("distance"))
