"""Appointed roles: building a label such as "FCE 1.13 - CHEFE", and reading one back."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    find_in_set,
    isnotnull,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring,
    translate,
    when,
)

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.functions.expressions import ColumnOrName, as_column, reusable
from cadre.functions.text import matches_whole, normalize, value_at

NO_ROLE_LEVEL = -1
OTHER_ROLE_LEVEL = 0

# Matches labels that mean "no role", ignoring case and surrounding whitespace.
_NO_ROLE_PATTERN = rf"(?iU)\s*+(?:NAN|{labels.NO_ROLE})?\s*"
# Defined explicitly because the JVM's word boundary treats combining accents as word characters.
_WORD_CHARACTER = r"[\p{L}\p{N}_]"


@reusable
def is_role_text(text: ColumnOrName, career: Career = IT_ANALYSTS) -> Column:
    """Check that a normalized role code or activity is neither empty nor a placeholder."""
    has_placeholder = as_column(text).contains(career.placeholder_marker)
    return ~(substring(text, 1, 1).isin("", "-", "0") | has_placeholder)


@reusable
def role_code(code: ColumnOrName, career: Career = IT_ANALYSTS) -> Column:
    """Extract the role family (the first word) from a normalized code and resolve aliases."""
    family = regexp_extract(code, r"(?U)\A[^\s-]*", 0)
    resolved = when(family.isin(*career.role_aliases), career.role_family).otherwise(
        family
    )
    return when(is_role_text(code, career), resolved)


@reusable
def role_level(level: ColumnOrName) -> Column:
    """Format a trimmed level without leading zeros: 0113 as "1.13", 1014 as "101.4", 05 as "5"."""
    digits = ltrim(level, lit("0"))
    formatted = regexp_replace(
        digits, r"\A([0-9](?=[0-9]{2}\z)|[0-9]{3}(?=[0-9]\z))", "$1."
    )
    return when(~as_column(level).startswith("-") & (digits != ""), formatted)


@reusable
def role_activity(activity: ColumnOrName, career: Career = IT_ANALYSTS) -> Column:
    """Return a normalized activity unchanged, or null if it is a placeholder."""
    return when(is_role_text(activity, career), as_column(activity))


@reusable
def role_label(
    code: ColumnOrName, level: ColumnOrName, activity: ColumnOrName
) -> Column:
    """Concatenate the non-null parts into a role label.

    The level is omitted if the code is null. Returns null if both code and activity are null.
    """
    prefix = when(isnotnull(code), concat_ws(" ", code, level))
    return when(
        coalesce(code, activity).isNotNull(), concat_ws(" - ", prefix, activity)
    )


@reusable
def level_order(label: ColumnOrName, career: Career = IT_ANALYSTS) -> Column:
    """Extract a label's level in the career's role family; 0 for other roles, -1 for no role.

    The level is the first sequence of exactly two digits that ends a word and follows the family
    code, either on the same line or at the very start of the next. If that number is not a valid
    level, later matches are ignored.
    """
    code = re.escape(career.role_family)
    # Placing the lookbehind after the code keeps the search a simple literal scan.
    family_pattern = rf"{code}(?<!{_WORD_CHARACTER}{code})(?!{_WORD_CHARACTER})"
    level_pattern = rf"(?<!\p{{Nd}})(\p{{Nd}}{{2}})(?!{_WORD_CHARACTER})"
    level_digits = regexp_extract(
        label, rf"(?iu){family_pattern}[^\n]*?\n?{level_pattern}", 1
    )
    level = find_in_set(level_digits, lit(",".join(_level_numbers(career))))
    return when(~matches_whole(label, _NO_ROLE_PATTERN), level).otherwise(NO_ROLE_LEVEL)


@reusable
def has_level(level: ColumnOrName) -> Column:
    """Check whether a ``level_order`` value is a level in the career's role family."""
    return as_column(level) > OTHER_ROLE_LEVEL


@reusable
def role_classes(
    level: ColumnOrName, career: Career = IT_ANALYSTS
) -> dict[str, Column]:
    """Derive the role summary, role type and level label columns from a ``level_order`` value."""
    levels = [f"{labels.LEVEL} {number}" for number in _level_numbers(career)]
    lookups = {
        "role_summary": [
            labels.OTHER_ROLES,
            *(f"{career.role_family} {name}" for name in levels),
        ],
        "role_type": [labels.OTHER_ROLES, *[career.role_family] * len(levels)],
        "level_label": [labels.OTHER_LEVELS, *levels],
    }
    position = as_column(level) - NO_ROLE_LEVEL + 1
    return {
        col: value_at([labels.NO_ROLE, *values], position)
        for col, values in lookups.items()
    }


def pay_code(label: ColumnOrName, career: Career = IT_ANALYSTS) -> Column:
    """The pay table's code for a label: "FCE 1.13 - CHEFE" is paid as "FCE 1 13"."""
    pattern = rf"\A{re.escape(career.role_family)} [0-9]\.[0-9]{{2}}(?= |\z)"
    return translate(regexp_substr(normalize(label), lit(pattern)), ".", " ")


def _level_numbers(career: Career) -> list[str]:
    return [f"{level:02}" for level in range(1, career.top_role_level + 1)]
