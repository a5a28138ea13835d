"""Giving each slot to the most urgent released job, exactly as one queue would, without walking through the slots.

This follows Dekel and Sahni's parallel scheduling. Slots are the narrowest *cells* of a tree, and a *group* of
neighbouring cells is one cell of the level above. On the way up, each group serves only the jobs released in it. A job
that finds no room even then has none in the true schedule either, so its release moves on to the next group. Any
choice of the remaining jobs fits into the group, up to its number of slots, which lets the level above ignore where
in it they are released. On the way down, the jobs of each cell are dealt to the cells within it.

Only SQL functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.sources.scratch import stage

_GROUP_CELLS = 64


def assign_slots(jobs: DataFrame, n_slots: int) -> DataFrame:
    """Add the ``slot`` of jobs that all fit into ``n_slots``, none of them before its ``release``.

    ``priority`` numbers the jobs from 0, the most urgent first.
    """
    band_size = max(_GROUP_CELLS, math.isqrt(n_slots))
    queued = jobs.withColumn("cell", F.col("release"))
    level = 0
    while _GROUP_CELLS ** (level + 1) < n_slots:
        served = _resolve_cell_overflow(
            queued.withColumn(f"earliest_{level}", F.col("cell")),
            _GROUP_CELLS**level,
            band_size,
        )
        queued = served.withColumn("cell", div(F.col("cell"), _GROUP_CELLS))
        level = level + 1
    served = _resolve_cell_overflow(queued, _GROUP_CELLS**level, band_size)
    for lower in reversed(range(level)):
        queued = served.withColumn(
            "cell", F.greatest(F.col("cell") * _GROUP_CELLS, f"earliest_{lower}")
        )
        served = _resolve_cell_overflow(
            queued.drop(f"earliest_{lower}"), _GROUP_CELLS**lower, band_size
        )
    return served.withColumnRenamed("cell", "slot")


def div(dividend: Column, divisor: Column | int) -> Column:
    """The whole part of a quotient, without a detour through floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def _resolve_cell_overflow(jobs: DataFrame, width: int, band_size: int) -> DataFrame:
    """Move jobs on until no ``cell`` holds more than ``width``. Those left over get the cell just after their group.

    Jobs are cut into bands of priority. A band needs to know only how many more urgent jobs arrive at each cell, so
    the bands of a group are served side by side, however crowded it is.
    """
    places = F.sequence(F.lit(0), F.lit(_GROUP_CELLS - 1))

    def arriving(place: Column) -> Column:
        return F.filter("jobs", lambda job: job["cell"] % _GROUP_CELLS == place)

    def fill_cell(state: Column, place: Column) -> Column:
        ahead = state["ahead"] + F.coalesce(F.col("urgent")[place], F.lit(0))
        room = F.least(F.greatest(width - ahead, F.lit(0)), F.lit(band_size)).cast(
            "int"
        )

        def take(queue: Column) -> Column:
            return F.struct(
                F.greatest(ahead - width, F.lit(0)).alias("ahead"),
                F.slice(queue, room + 1, band_size).alias("waiting"),
                F.array_append(state["cells"], F.slice(queue, 1, room)).alias("cells"),
            )

        return F.transform(
            F.array(F.sort_array(F.concat(state["waiting"], arriving(place)))), take
        )[0]

    keys = div(F.col("cell"), _GROUP_CELLS).alias("group"), div(
        F.col("priority"), band_size
    ).alias("band")
    members = F.collect_list(F.struct("priority", *jobs.drop("priority").columns))
    bands = stage(jobs.groupBy(*keys).agg(members.alias("jobs")))

    counts = bands.select(
        "group",
        "band",
        F.transform(places, lambda place: F.size(arriving(place))).alias("counts"),
    )
    before = (
        Window.partitionBy("group")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    urgent = F.array(
        *(F.sum(F.col("counts")[place]).over(before) for place in range(_GROUP_CELLS))
    )
    bands = bands.join(
        counts.select("group", "band", urgent.alias("urgent")).hint("merge"),
        ["group", "band"],
    )

    start = F.struct(
        F.lit(0).cast("bigint").alias("ahead"),
        F.slice("jobs", 1, 0).alias("waiting"),
        F.slice(F.array("jobs"), 1, 0).alias("cells"),
    )
    cells = F.aggregate(
        places,
        start,
        fill_cell,
        lambda state: F.array_append(state["cells"], state["waiting"]),
    )
    served = bands.select("group", F.posexplode(cells)).select(
        "group", "pos", F.inline("col")
    )
    return served.withColumn("cell", F.col("group") * _GROUP_CELLS + F.col("pos")).drop(
        "group", "pos"
    )
