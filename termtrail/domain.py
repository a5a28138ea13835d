"""Domain definitions for academic standing: states, period classes, rules, column names and features."""

from dataclasses import dataclass
from typing import NamedTuple

from termtrail.errors import InvalidInputError

# Academic states. PAP and PAT are partial and total academic probation.
APPLICANT = "Aspirante inscrito"
FIRST_TIME = "Primera vez en una carrera"
CONTINUING = "Continuo regular"
PARTIAL_PROBATION = "PAP"
TOTAL_PROBATION = "PAT"
RECOVERING = "Recuperación académica"
EXCLUDED = "Exclusión"

ACTIVE_STATES = (FIRST_TIME, CONTINUING, PARTIAL_PROBATION, TOTAL_PROBATION, RECOVERING)
RISK_STATES = (PARTIAL_PROBATION, TOTAL_PROBATION, EXCLUDED)

# States supported by the prediction service; each state is encoded as its index.
SERVED_STATES = (CONTINUING, EXCLUDED, PARTIAL_PROBATION, TOTAL_PROBATION, FIRST_TIME)
REPORTED_STATES = (*SERVED_STATES, RECOVERING)

# Period classes, based on whether the term grade (PPP) and cumulative grade (PPA) pass.
BOTH_PASS = "regular"
CUMULATIVE_FAILS = "recuperacion"
CUMULATIVE_UNKNOWN = "recupera"
TERM_FAILS = "pap"
BOTH_FAIL = "exclusion"
PERIOD_CLASSES = (
    BOTH_PASS,
    CUMULATIVE_FAILS,
    CUMULATIVE_UNKNOWN,
    TERM_FAILS,
    BOTH_FAIL,
)

# Transition symbols for the first row of a history and for rows that match no rule.
ADMISSION_SYMBOL = "n"
STAY_SYMBOL = "a"


class TransitionRule(NamedTuple):
    """A student in ``state`` whose period has ``period_class`` moves to ``next_state``."""

    state: str
    period_class: str
    next_state: str
    symbol: str


# Transition rules under the current academic regulations.
CURRENT_RULES = (
    TransitionRule(FIRST_TIME, BOTH_PASS, CONTINUING, "a"),
    TransitionRule(FIRST_TIME, TERM_FAILS, PARTIAL_PROBATION, "b"),
    TransitionRule(CONTINUING, BOTH_PASS, CONTINUING, "a"),
    TransitionRule(CONTINUING, TERM_FAILS, PARTIAL_PROBATION, "b"),
    TransitionRule(PARTIAL_PROBATION, CUMULATIVE_UNKNOWN, CONTINUING, "a"),
    TransitionRule(PARTIAL_PROBATION, TERM_FAILS, TOTAL_PROBATION, "b"),
    TransitionRule(TOTAL_PROBATION, CUMULATIVE_UNKNOWN, CONTINUING, "a"),
    TransitionRule(TOTAL_PROBATION, CUMULATIVE_FAILS, RECOVERING, "e"),
    TransitionRule(TOTAL_PROBATION, BOTH_FAIL, EXCLUDED, "d"),
    TransitionRule(RECOVERING, CUMULATIVE_UNKNOWN, CONTINUING, "a"),
    TransitionRule(RECOVERING, BOTH_FAIL, EXCLUDED, "d"),
)

PASSING_GRADE = 3.2


@dataclass(frozen=True)
class Thresholds:
    """The minimum passing term grade (``ppp``) and cumulative grade (``ppa``)."""

    ppp: float = PASSING_GRADE
    ppa: float = PASSING_GRADE

    def __post_init__(self) -> None:
        if not (self.ppp > 0 and self.ppa > 0):
            raise InvalidInputError(
                f"Thresholds must be above zero, got ppp={self.ppp} and ppa={self.ppa}"
            )


GRADES = ("ppp", "ppa")
STATE_COLUMN = "automata_estado_math"
SYMBOL_COLUMN = "transicion_math"

# Accepted source headers for each column, in priority order.
COLUMN_ALIASES = {
    "id": ("ID", "id", "Id", "ID_ESTUDIANTE", "MATRICULA"),
    "periodo": ("PERIODO", "periodo", "Periodo", "SEMESTRE", "ANIO_PERIODO"),
    "programa": ("PROGRAMA", "programa", "Programa", "CARRERA", "PROGRAMA_ACADEMICO"),
    "ppp": ("PROMEDIO", "promedio", "Promedio", "PPP", "PROMEDIO_PERIODICO"),
    "ppa": (
        "PROMEDIO_ACUMULADO",
        "promedio_acumulado",
        "Promedio_acumulado",
        "PPA",
        "PROMEDIO_ACUM",
    ),
    "estado_original": (
        "ESTADO",
        "estado",
        "Estado",
        "ESTADO_AUTOMATA",
        "estado_automata",
        "ESTADO_ACADEMICO",
    ),
}
MANDATORY_COLUMNS = ("id", "periodo", "programa")

# Fill values used during cleaning for a missing programme or registrar standing.
UNKNOWN_PROGRAM = "nan"
UNKNOWN_STANDING = "DESCONOCIDO"


class Feature(NamedTuple):
    """A model feature: its column, its name in requests and metrics documents, and its display name in reports."""

    column: str
    name: str
    display_name: str


# Model features, in training order.
FEATURES = (
    Feature("ppp", "PPP", "Promedio del Periodo (PPP)"),
    Feature("ppa", "PPA", "Promedio Acumulado (PPA)"),
    Feature(
        "estado_actual_encoded", "ESTADO_ACTUAL_ENCODED", "Estado Académico Actual"
    ),
    Feature("programa_encoded", "PROGRAMA_ENCODED", "Programa Académico"),
)
GRADE_FEATURES = FEATURES[:2]
CODE_FEATURES = FEATURES[2:]
TARGET_COLUMN = "target_estado"
# Model name used in responses and metrics documents.
MODEL_NAME = "Random Forest Classifier"
