"""Positional layouts of the lake's delimited text files.

A layout names the fields of a line in file order with their types. Types are
applied on read, by position, exactly as a text table declared over the folder
would apply them; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Field names and types of a delimited text file, in file order."""

    name: str
    columns: tuple[tuple[str, str], ...]
    sep: str = ","

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]


# Film catalogue: id, title with its year in parentheses, pipe-separated genres.
MOVIES = Layout("movies", (("movie_id", "int"), ("title", "string"), ("genres", "string")))

# Rating delivery: stars declared as whole numbers, time as epoch seconds.
RATINGS = Layout(
    "ratings",
    (("user_id", "int"), ("movie_id", "int"), ("rating", "int"), ("rated_at", "bigint")),
)

# Second rating delivery: the time is text typed as a timestamp without time zone.
RATINGS_ALT = Layout(
    "ratings_alt",
    (("user_id", "int"), ("movie_id", "int"), ("rating", "int"), ("rated_at", "timestamp")),
)

# Rating delivery read as standard CSV: stars keep their half steps.
RATINGS_DECIMAL = Layout(
    "ratings",
    (("user_id", "int"), ("movie_id", "int"), ("rating", "double"), ("rated_at", "bigint")),
)

# A genre report file read back: tab-separated title, year and (truncated) rating.
GENRE_TABLE = Layout(
    "genre_table", (("title", "string"), ("year", "int"), ("rating", "int")), sep="\t"
)

# A report as its comma-text export holds it.
REPORT_TEXT = Layout("report", (("title", "string"), ("year", "string"), ("avrating", "double")))
