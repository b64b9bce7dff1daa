"""Build small landing-log DataFrames from text written in the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "file_name STRING, file_modified TIMESTAMP, line_no INT, line STRING"


def lines_frame(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """One row per line of each ``{file_name: text}``, as a landing log holds them."""
    import datetime

    rows = []
    for k, (name, text) in enumerate(files.items()):
        landed = datetime.datetime(2020, 1, 1 + k)
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, landed, i, line))
    return spark.createDataFrame(rows, SCHEMA)


# The catalogue and ratings of the worked examples; quotes, commas, a trailing
# space, a short title, non-ASCII text and an empty rating are deliberate.
MOVIES_CSV = """movieId,title,genres
1,Orbit (1999),Action|Sci-Fi
2,"Signal, The (2001)",Sci-Fi
3,Orbit (2010),Sci-Fi
4,Orbit (1999),Sci-Fi|Comedy
5,"The ""Big"" Moon (1985)",Sci-Fi
6,Night Shift,Sci-Fi
7,Drift (2005) ,Sci-Fi
8,Up,Sci-Fi
9,Unseen (2020),Sci-Fi
10,Picnic (1994),Comedy
11,Lower (2002),sci-fi
12,Été (2003),Sci-Fi"""

RATINGS_CSV = """userId,movieId,rating,timestamp
1,1,4.5,900000001
2,1,3.0,900000002
3,4,0.5,900000003
1,2,5.0,900000004
1,3,2.5,900000005
1,5,4.0,900000006
1,6,3.5,900000007
1,7,1.0,900000008
1,8,5.0,900000009
1,10,4.0,900000010
1,11,2.0,900000011
1,12,,900000012
1,99,5.0,900000013"""
