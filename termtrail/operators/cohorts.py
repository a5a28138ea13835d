"""Student, term and cohort reports built from labelled histories ordered by period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.domain import ACTIVE_STATES, EXCLUDED, STATE_COLUMN
from termtrail.functions.numbers import integer_divide
from termtrail.operators.histories import Histories
from termtrail.operators.measures import (
    first_value,
    next_value,
    previous_value,
    running_total,
)

ROW_ORDER = ("periodo", "row_id")
ROUTE_SEPARATOR = " > "
TERMS_PER_YEAR = 2


def build_student_histories(checkpoint: DataFrame) -> Histories:
    """Group checkpoint rows into one history per student, sorted by period and then load order."""
    return Histories.of(checkpoint, ["id"], ROW_ORDER)


def current_standing(checkpoint: DataFrame) -> DataFrame:
    """Return one row per student with their history's size and period range, latest values and first exclusion."""
    period = F.col("periodo")
    state = F.col(STATE_COLUMN)
    df = (
        build_student_histories(checkpoint)
        .measure(next_periodo=next_value(period))
        .rows
    )

    def get_latest_value(column: str) -> Column:
        return F.max(F.when(F.col("next_periodo").isNull(), F.col(column)))

    return df.groupBy("id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(_is_last_in_term()).alias("n_periods"),
        F.min(period).alias("first_periodo"),
        F.max(period).alias("last_periodo"),
        get_latest_value("programa").alias("programa"),
        get_latest_value("ppa").alias("ppa"),
        get_latest_value(STATE_COLUMN).alias("state"),
        F.coalesce(
            get_latest_value(STATE_COLUMN).isin(*ACTIVE_STATES), F.lit(False)
        ).alias("is_active"),
        F.min(F.when(state == EXCLUDED, period)).alias("first_exclusion_periodo"),
    )


def get_latest_records(checkpoint: DataFrame) -> DataFrame:
    """Return the latest record for each student. Map-side aggregation avoids skew from long histories."""
    value_columns = [name for name in checkpoint.columns if name != "id"]
    latest = F.max_by(F.struct(*value_columns), F.struct(*ROW_ORDER)).alias("latest")
    return checkpoint.groupBy("id").agg(latest).select("id", "latest.*")


def count_latest_enrolment(checkpoint: DataFrame) -> DataFrame:
    """Count students in the table's latest period by programme and state."""
    df = checkpoint.select(
        "id", *ROW_ORDER, "programa", F.col(STATE_COLUMN).alias("state")
    )
    enrolled_df = get_latest_records(
        df.where(F.col("periodo") == checkpoint.agg(F.max("periodo")).scalar())
    )
    return enrolled_df.groupBy("programa", "state").agg(
        F.count("*").alias("n_students")
    )


def state_spells(checkpoint: DataFrame) -> DataFrame:
    """Return one row per run of consecutive records in the same state. Null states do not interrupt a run."""
    state = F.col("state")
    histories = build_student_histories(
        checkpoint.withColumnRenamed(STATE_COLUMN, "state").where(state.isNotNull())
    )
    with_adjacent_states = histories.measure(
        before=previous_value(state), after=next_value(state)
    )
    df = with_adjacent_states.measure(
        spell_no=running_total((~state.eqNullSafe(F.col("before"))).cast("int"))
    ).rows
    return df.groupBy("id", "spell_no", "state").agg(
        F.min("periodo").alias("first_periodo"),
        F.max("periodo").alias("last_periodo"),
        F.count("*").alias("n_rows"),
        F.max(F.nullif("after", state)).alias("next_state"),
    )


def count_students_by_state(checkpoint: DataFrame) -> DataFrame:
    """Count students by period, programme and state, using each student's last record in each period."""
    period = F.col("periodo")
    n_students = F.col("n_students")
    df = (
        build_student_histories(checkpoint)
        .measure(next_periodo=next_value(period), cohort=first_value(period))
        .rows
    )
    return (
        df.where(_is_last_in_term())
        .groupBy("periodo", "programa", F.col(STATE_COLUMN).alias("state"))
        .agg(
            F.count("*").alias("n_students"),
            F.count_if(period == F.col("cohort")).alias("n_new"),
        )
        .withColumn(
            "share",
            n_students
            / F.sum(n_students).over(Window.partitionBy("periodo", "programa")),
        )
    )


def compute_survival_curve(checkpoint: DataFrame) -> DataFrame:
    """Compute each entry cohort's Kaplan-Meier survival curve over terms attended, with exclusion as the event."""
    period = F.col("periodo")
    exclusion_flag = F.col(STATE_COLUMN).eqNullSafe(EXCLUDED).cast("int")
    new_term_flag = (~period.eqNullSafe(F.col("previous_periodo"))).cast("int")
    at_risk = (
        build_student_histories(checkpoint)
        .measure(
            cohort=first_value(period),
            previous_periodo=previous_value(period),
            so_far=running_total(exclusion_flag),
        )
        .where(F.col("so_far") == exclusion_flag)
        .measure(term_no=running_total(new_term_flag))
    )
    conditional_survival = 1 - F.col("n_excluded") / F.col("n_at_risk")
    return (
        at_risk.rows.groupBy("cohort", F.col("term_no").cast("int").alias("term_no"))
        .agg(
            F.sum(new_term_flag).alias("n_at_risk"),
            F.sum(exclusion_flag).alias("n_excluded"),
        )
        .withColumn(
            "survival",
            F.product(conditional_survival).over(
                Window.partitionBy("cohort").orderBy("term_no")
            ),
        )
    )


def find_common_routes(checkpoint: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most common routes per entry programme. A route lists states in order of first appearance."""
    first_visits = (
        checkpoint.dropna(subset=[STATE_COLUMN])
        .groupBy("id", STATE_COLUMN)
        .agg(F.min(F.struct(*ROW_ORDER, STATE_COLUMN, "programa")).alias("visit"))
    )
    # The collected list is bounded by the number of distinct states, regardless of history length.
    student_visits = first_visits.groupBy("id").agg(
        F.sort_array(F.collect_list("visit")).alias("visits")
    )
    visits = F.col("visits")
    routes = student_visits.groupBy(
        visits[0]["programa"].alias("entry_programa"),
        F.array_join(visits[STATE_COLUMN], ROUTE_SEPARATOR).alias("route"),
    ).agg(F.count("*").alias("n_students"))
    program_window = Window.partitionBy("entry_programa")
    return routes.select(
        "entry_programa",
        F.row_number()
        .over(program_window.orderBy(F.desc("n_students"), "route"))
        .alias("rank"),
        "route",
        "n_students",
        (F.col("n_students") / F.sum("n_students").over(program_window)).alias("share"),
    ).where(F.col("rank") <= top_n)


def transfers_and_absences(checkpoint: DataFrame) -> DataFrame:
    """Return the terms in which a student changes programme or returns after skipping terms."""
    terms = (
        build_student_histories(checkpoint)
        .measure(next_periodo=next_value(F.col("periodo")))
        .where(_is_last_in_term())
    )
    transitions = terms.measure(
        from_periodo=previous_value(F.col("periodo")),
        from_programa=previous_value(F.col("programa")),
        from_state=previous_value(F.col(STATE_COLUMN)),
    )
    return transitions.rows.select(
        "id",
        "periodo",
        "from_periodo",
        "from_programa",
        F.col("programa").alias("to_programa"),
        "from_state",
        F.coalesce(F.col("from_programa") != F.col("programa"), F.lit(False)).alias(
            "is_transfer"
        ),
        (
            _period_to_term_index(F.col("periodo"))
            - _period_to_term_index(F.col("from_periodo"))
            - 1
        ).alias("terms_away"),
    ).where(F.col("is_transfer") | (F.col("terms_away") > 0))


def _is_last_in_term() -> Column:
    return ~F.col("periodo").eqNullSafe(F.col("next_periodo"))


def _period_to_term_index(period: Column) -> Column:
    """Convert a period (year * 10 + term) to terms since year 0, or null if the term number is invalid."""
    term = period % 10
    return F.when(
        term.between(1, TERMS_PER_YEAR),
        integer_divide(period, 10) * TERMS_PER_YEAR + term,
    )
