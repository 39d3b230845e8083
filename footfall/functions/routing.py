"""Route assignment: which output of the report holds a region.

Routing is a fixed list: the four known regions have their own outputs and
every other region text, however close to a known one ('north', '"West"',
a no-break space, look-alike letters), goes to output 0. The comparison is
exact on the trimmed text; routing never changes the region itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known regions and their base output numbers; anything else uses route 0.
REGION_ROUTES = {"North": 0, "South": 1, "East": 2, "West": 3}
KNOWN_REGIONS = tuple(REGION_ROUTES)
DEFAULT_ROUTES = 4


def base_route(region: Column, routes: dict[str, int] | None = None) -> Column:
    """The base route of ``region`` from the fixed list, 0 when unknown."""
    table = REGION_ROUTES if routes is None else routes
    expr = F.lit(0)
    for name, number in reversed(list(table.items())):
        expr = F.when(region == F.lit(name), F.lit(number)).otherwise(expr)
    return expr.cast("int")


def route_of(region: Column, num_routes: int = DEFAULT_ROUTES, routes: dict[str, int] | None = None) -> Column:
    """Output number of ``region`` when the report has ``num_routes`` outputs."""
    if num_routes < 1:
        raise ValueError("num_routes must be at least 1")
    return F.pmod(base_route(region, routes), F.lit(num_routes)).cast("int")


def is_known_region(region: Column, routes: dict[str, int] | None = None) -> Column:
    """True when ``region`` is exactly one of the listed regions."""
    table = REGION_ROUTES if routes is None else routes
    return region.isin(list(table))
