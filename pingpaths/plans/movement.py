"""Jobs on how vehicles move through town, for animation, riders and planners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingpaths.config import GAP_SECONDS
from pingpaths.operators import movement as M
from pingpaths.operators.pings import lake_pings
from pingpaths.sources.tables import landed_pings


def fleet_animation_frames(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS) -> DataFrame:
    """Every vehicle's place at each full minute it was in service, to animate the fleet on a map."""
    return M.minute_positions(lake_pings(landed_pings(spark, tables_dir)), gap)


def route_headways(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS,
                   cell_degrees: float = M.CELL_DEGREES) -> DataFrame:
    """How long riders wait between two vehicles of a route, wherever it leads from one grid cell into another."""
    return M.headways(lake_pings(landed_pings(spark, tables_dir)), gap, cell_degrees)


def route_travel_times(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS,
                       cell_degrees: float = M.CELL_DEGREES) -> DataFrame:
    """How long rides between any two places of a route really took, by local hour of departure."""
    return M.travel_times(lake_pings(landed_pings(spark, tables_dir)), gap, cell_degrees)
