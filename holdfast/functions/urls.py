"""URL splitting for result-file URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# protocol://domain[:port]/path?query#fragment; the protocol holds no ':' or '/'.
_URL = r"(?s)^([^:/]+)://([^/]*)(.*)$"


def split_url(c) -> Column:
    """Struct of protocol, domain (port included) and path (query and fragment
    included); all three are '' when the text has no 'protocol://' prefix.
    Nothing is unescaped, so spaces and other characters are kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.struct(
        F.regexp_extract(c, _URL, 1).alias("protocol"),
        F.regexp_extract(c, _URL, 2).alias("domain"),
        F.regexp_extract(c, _URL, 3).alias("path"),
    )
