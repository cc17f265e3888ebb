"""Three derived channels of one series: its cycle phase, the phase's sine and its threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.operators.phase import DEFAULT_BLOCK, cycle_phase
from signalframe.operators.series import above_level, sine_of_phase
from signalframe.session import written

CHANNEL_KEYS = ("temp", "pressure", "door")


def expand_channels(phased: DataFrame, level: float = 0.4, keep: tuple[str, ...] = ("seq", "ts_ms")) -> DataFrame:
    """Turn each phase row into three keyed rows (temp, pressure, door) in one pass.

    ``inline`` over a three-element array reads the input once; a three-way
    union would scan it three times.
    """
    p = F.col("value")
    channels = F.array(
        F.struct(F.lit(CHANNEL_KEYS[0]).alias("key"), p.alias("value")),
        F.struct(F.lit(CHANNEL_KEYS[1]).alias("key"), sine_of_phase(p).alias("value")),
        F.struct(F.lit(CHANNEL_KEYS[2]).alias("key"), above_level(p, level).alias("value")),
    )
    return phased.select(*keep, F.inline(channels))


def derive_channels(points: DataFrame, source_key: str, n: int = 10, level: float = 0.4,
                    keep: tuple[str, ...] = ("seq", "ts_ms"), block_size: int = DEFAULT_BLOCK,
                    index_col: str | None = None) -> DataFrame:
    """Phase of the rows of ``source_key`` (by seq), then temp, pressure and door rows per source row.

    ``index_col`` adds each source row's position in the series to ``keep``.
    The points are read once: numbering goes over a copy of the one series.
    """
    source = written(points.where(F.col("key") == F.lit(source_key)).select("key", *keep), "series")
    phased = cycle_phase(source, n=n, block_size=block_size, index_col=index_col)
    cols = keep + ((index_col,) if index_col else ())
    return expand_channels(phased, level=level, keep=cols)
