"""Raw input file formats. Fields are positional, with no quoting or escaping."""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class FieldType:
    """A regex that a field must fully match, and the Spark SQL type it is cast to.

    In the pattern, ``<any>`` matches any character that does not start a separator.
    """

    pattern: str
    sql_type: str


ID = FieldType(" *[0-9]{1,18} *", "long")
NUMBER = FieldType(" *-?[0-9]{1,9}(?:[.][0-9]+)? *", "double")
TEXT = FieldType("<any>++", "string")
OPTIONAL_TEXT = FieldType("<any>*+", "string")

#: An unparseable line containing this marker (ASCII case-insensitive) is treated as a header.
HEADER_MARKER = "userid"


@dataclass(frozen=True)
class LineFormat:
    """A delimited line format: the separator and the required leading fields, in order."""

    separator: str
    fields: dict[str, FieldType]
    has_headers: bool = False
    allows_more_fields: bool = True

    @property
    def pattern(self) -> str:
        """A Java regular expression that matches exactly the well-formed lines."""
        separator = re.escape(self.separator)
        fields_pattern = separator.join(
            field_type.pattern for field_type in self.fields.values()
        )
        end_pattern = rf"(?:{separator}|\z)" if self.allows_more_fields else r"\z"
        return (
            r"(?s)\A"
            + fields_pattern.replace("<any>", f"(?:(?!{separator}).)")
            + end_pattern
        )


_PAIR_FIELDS = {"user_id": ID, "movie_id": ID}
_RATING_FIELDS = {**_PAIR_FIELDS, "rating": NUMBER}

RATINGS_DAT = LineFormat("::", _RATING_FIELDS)
PAIRS_DAT = LineFormat("::", _PAIR_FIELDS)
USERS_DAT = LineFormat("::", {"user_id": ID, "gender": TEXT})
MOVIES_DAT = LineFormat("::", {"movie_id": ID, "title": OPTIONAL_TEXT, "genres": TEXT})
RATINGS_CSV = LineFormat(",", _RATING_FIELDS, has_headers=True)
PAIRS_CSV = LineFormat(",", _PAIR_FIELDS, has_headers=True)
BASKETS_CSV = LineFormat(",", _PAIR_FIELDS)


def points_format(dimensions: int = 4) -> LineFormat:
    """Return a format with coordinates ``x1, x2, ...``, a label and no trailing fields."""
    coordinates = {f"x{axis}": NUMBER for axis in range(1, dimensions + 1)}
    return LineFormat(",", {**coordinates, "label": TEXT}, allows_more_fields=False)
