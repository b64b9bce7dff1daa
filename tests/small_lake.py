"""Write a tiny film lake of text files for job tests."""

from __future__ import annotations

import os

from tests.lines import MOVIES_CSV, RATINGS_CSV

# The second rating delivery: text times, one bad time and a header line.
RATINGS_ALT_CSV = """userId,movieId,rating,timestampId
1,1,4.5,1999-03-07 19:10:49
2,1,3.0,964982703
3,4,0.5,2003-12-22 01:56:37
1,3,2.5,2019-02-30 10:00:00
1,10,4.0,2005-01-01 00:00:00
"""


def write_file(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def small_lake(root: str, crlf_ratings: bool = False) -> str:
    """A lake with two film files, one rating file and one second-delivery file."""
    lake = os.path.join(root, "lake")
    head, *films = MOVIES_CSV.split("\n")
    write_file(f"{lake}/movies/movies-000.csv", "\n".join([head, *films[:6]]) + "\n")
    write_file(f"{lake}/movies/movies-001.csv", "\n".join([head, *films[6:]]) + "\n")
    ratings = RATINGS_CSV.replace("\n", "\r\n") if crlf_ratings else RATINGS_CSV
    write_file(f"{lake}/ratings/ratings-000.csv", ratings + ("\r\n" if crlf_ratings else "\n"))
    write_file(f"{lake}/ratings-alt/ratings-alt-000.csv", RATINGS_ALT_CSV)
    return lake
