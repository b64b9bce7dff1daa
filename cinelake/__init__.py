"""Film and rating ELT on Spark.

Reads delimited film and rating deliveries from a data lake, types them as the
lake's text tables read them, builds per-genre reports of title, year and
average rating, stores them as catalog tables and exports them as text, TSV or
JSON through jobs that are safe to rerun.
"""

__version__ = "0.1.0"
