"""Column expressions for grades, which combine a career class and a step, such as "B-IV"."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    substring_index,
    when,
)

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.functions.expressions import ColumnOrName, as_column, reusable
from cadre.functions.text import capitalize, normalize, position_in, value_at


@reusable
def roman_step(step: ColumnOrName) -> Column:
    """Convert a trimmed step such as 3, 03 or 003 to Roman numerals; pass other strings through."""
    padded_steps = [f"{number:03}" for number in range(1, len(labels.ROMAN_STEPS) + 1)]
    number = when(length(step) <= 3, position_in(padded_steps, lpad(step, 3, "0")))
    return coalesce(value_at(labels.ROMAN_STEPS, number), step, lit(labels.NO_VALUE))


@reusable
def is_suspect_step(
    cls: ColumnOrName, step: ColumnOrName, career: Career = IT_ANALYSTS
) -> Column:
    """Flag a Roman step that is invalid for its normalized class. Unknown classes are skipped."""
    valid_grades = [grade.upper() for grade in career.ladder]
    is_known_class = as_column(cls).isin(career.classes).eqNullSafe(True)
    return is_known_class & ~concat_ws("-", cls, step).isin(valid_grades)


@reusable
def grade_label(cls: ColumnOrName, step: ColumnOrName, suspect: ColumnOrName) -> Column:
    """Build a grade label from a normalized class and a Roman step, with a marker if suspect."""
    return concat(
        coalesce(capitalize(cls), lit(labels.NO_VALUE)),
        lit("-"),
        step,
        when(as_column(suspect), labels.SUSPECT_MARK).otherwise(""),
    )


@reusable
def grade_class(grade: ColumnOrName) -> Column:
    """Extract the class from a grade label. A leading hyphen yields an empty string."""
    return coalesce(normalize(substring_index(grade, "-", 1)), lit(labels.UNKNOWN))


@reusable
def career_order(
    cls: ColumnOrName, career: Career = IT_ANALYSTS
) -> tuple[Column, Column]:
    """Return sort keys that order classes from junior to senior, with unknown classes last."""
    return position_in(career.classes, cls).asc_nulls_last(), as_column(cls)
