"""Strict reading of JSON documents held in a column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_documents(text: Column, fields: str) -> Column:
    """Reads text as JSON for `only_object`.

    Spark's reader stops behind the first value, so text after an object would go
    unnoticed.  The text is therefore put into an array and followed by an element
    with its length, which is only found if the text is exactly one value."""
    marked = F.concat(F.lit("["), text, F.lit(',{"length":'), F.length(text).cast("string"), F.lit("}]"))
    return F.from_json(marked, f"array<struct<{fields}, length: int>>", {"allowSingleQuotes": "false"})


def only_object(documents: Column, text: Column) -> Column:
    """The struct of a text that is one JSON object and nothing else, or null."""
    whole = (F.size(documents) == 2) & (F.get(documents, 1).getField("length") == F.length(text))
    return F.when(whole, F.get(documents, 0))


def json_string(value: Column) -> Column:
    """A VARIANT's text if it is a string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
