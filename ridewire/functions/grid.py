"""Grid cells: snap a coordinate to the centre of its 0.005-degree cell.

A cell's index is ``floor(x / 0.005)``; its centre is
``((index * 0.005) * 10000 + 25) / 10000``, where 25 is half a cell in
units of 1e-4 degree.  Every operand and every intermediate result is a
32-bit float, so 40.76 lands in cell 8152 with centre 40.762497.  Spark
widens float arithmetic to double, so each step computes in double and
rounds back to float; for +, -, * and / on float operands that gives the
float32 result exactly.  The index floors, so -0.001 is in cell -1.

Jobs group on the two integer indices and only build the centres and the
text key once per group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell size in degrees and the scale its half-cell offset is written in.
CELL_DEGREES = 0.005
CENTRE_SCALE = 10000.0


def _f32(value: float) -> float:
    """The double that a float32 constant widens to."""
    return float(np.float32(value))


def _round_f32(c: Column) -> Column:
    return c.cast("float").cast("double")


def cell_index(x: Column | str, cell: float = CELL_DEGREES) -> Column:
    """bigint index of the cell holding coordinate ``x`` (float32 arithmetic)."""
    x = F.col(x) if isinstance(x, str) else x
    quotient = _round_f32(x.cast("float").cast("double") / F.lit(_f32(cell)))
    return F.floor(quotient).cast("bigint")


def cell_centre(index: Column | str, cell: float = CELL_DEGREES) -> Column:
    """float centre of cell ``index`` (float32 arithmetic at every step)."""
    index = F.col(index) if isinstance(index, str) else index
    half = _f32(cell * CENTRE_SCALE / 2.0)
    step = _round_f32(index.cast("float").cast("double") * F.lit(_f32(cell)))
    step = _round_f32(step * F.lit(_f32(CENTRE_SCALE)))
    step = _round_f32(step + F.lit(half))
    return (step / F.lit(_f32(CENTRE_SCALE))).cast("float")


def cell_key(lat_centre: Column | str, lon_centre: Column | str) -> Column:
    """Text key ``"lat,lon"``: each centre as the shortest text that reads
    back as the same float."""
    lat_centre = F.col(lat_centre) if isinstance(lat_centre, str) else lat_centre
    lon_centre = F.col(lon_centre) if isinstance(lon_centre, str) else lon_centre
    return F.concat_ws(",", lat_centre.cast("string"), lon_centre.cast("string"))


def has_coordinates(lat: str = "latitude", lon: str = "longitude") -> Column:
    """True when both coordinates are present and not NaN."""
    return (
        F.col(lat).isNotNull()
        & F.col(lon).isNotNull()
        & ~F.isnan(F.col(lat))
        & ~F.isnan(F.col(lon))
    )


def with_cell_index(df, lat: str = "latitude", lon: str = "longitude"):
    """Add ``lat_idx`` and ``lon_idx`` for the coordinates."""
    return df.withColumn("lat_idx", cell_index(lat)).withColumn("lon_idx", cell_index(lon))


def cell_columns(lat_idx: str = "lat_idx", lon_idx: str = "lon_idx") -> list[Column]:
    """``key``, ``latitude`` and ``longitude`` of a cell from its indices."""
    lat_c = cell_centre(lat_idx)
    lon_c = cell_centre(lon_idx)
    return [
        cell_key(lat_c, lon_c).alias("key"),
        lat_c.alias("latitude"),
        lon_c.alias("longitude"),
    ]
