"""Classify academic periods by term grade and cumulative grade."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termtrail import domain
from termtrail.domain import Thresholds
from termtrail.functions.lookups import lookup_by_index
from termtrail.functions.numbers import nan_to_null


def period_class_code(ppp: Column, ppa: Column, thresholds: Thresholds) -> Column:
    """Return the period's class as an index into ``PERIOD_CLASSES``. A missing grade neither passes nor fails."""
    class_index = domain.PERIOD_CLASSES.index
    term_passes = nan_to_null(ppp) >= thresholds.ppp
    cumulative_passes = nan_to_null(ppa) >= thresholds.ppa
    return (
        F.when(term_passes & cumulative_passes, class_index(domain.BOTH_PASS))
        .when(term_passes & ~cumulative_passes, class_index(domain.CUMULATIVE_FAILS))
        .when(term_passes, class_index(domain.CUMULATIVE_UNKNOWN))
        .when(~term_passes & ~cumulative_passes, class_index(domain.BOTH_FAIL))
        .otherwise(class_index(domain.TERM_FAILS))
    )


def period_class(ppp: Column, ppa: Column, thresholds: Thresholds) -> Column:
    """Return the name of the period's class."""
    return lookup_by_index(
        domain.PERIOD_CLASSES, period_class_code(ppp, ppa, thresholds)
    )


def grades_equal(ppp: Column, ppa: Column) -> Column:
    """Return whether both grades are present and equal; never null."""
    return F.coalesce(nan_to_null(ppp) == ppa, F.lit(False))
