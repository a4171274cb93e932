"""Project stage rules of the organisation and project pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "Not Available"

# Labels of the organisation page's stage scale, stage 0 to 7.
STAGE_LABELS = ["No Information", "Knowledge", "Interest", "Decision",
                "Implementation", "Adoption", "Spread", "Sustained"]

# Labels of the project page's stage scale, 0 to 7; stage 3 splits into
# "Decision: No" (3) and "Decision: Yes" (4), so later stages move up one.
VIEW_STAGE_LABELS = ["No Information", "Knowledge", "Interest", "Decision: No",
                     "Decision: Yes", "Implementation", "Adoption", "Spread"]

# Colours of the organisation page's bars: ended projects and the others.
ENDED_COLOR = "teal"
ACTIVE_COLOR = "blue"


def stage_number(stage: Column) -> Column:
    """First run of ASCII digits as an int, else 0 ('3.1 - x' -> 3, 'Stage 4' -> 4)."""
    digits = F.regexp_extract(stage, "[0-9]+", 0)
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def view_stage_number(number: Column, interest: Column) -> Column:
    """Project-page stage: n + 1 above 3; 4 for a 3 whose interest says ' Yes - '."""
    return (F.when(number > 3, number + 1)
            .when((number == 3) & interest.contains(" Yes - "), F.lit(4))
            .otherwise(number))


def project_ended(number: Column, interest: Column) -> Column:
    """'Yes' for a stage-3 line whose interest contains 'Decision No', else 'No'."""
    ended = (number == 3) & F.coalesce(interest.contains("Decision No"), F.lit(False))
    return F.when(ended, F.lit("Yes")).otherwise(F.lit("No"))


def status_color(ended: Column, ended_color: str = ENDED_COLOR,
                 active_color: str = ACTIVE_COLOR) -> Column:
    return F.when(ended == "Yes", F.lit(ended_color)).otherwise(F.lit(active_color))


def label_of(number: Column, labels: list[str]) -> Column:
    """Label at position ``number`` (0-based) of ``labels``; null outside."""
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), number + 1)
