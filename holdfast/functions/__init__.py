"""Column functions: each takes and returns a Column built from Spark built-ins."""

from holdfast.functions.text import (
    NULL_WORDS,
    base64_decode,
    dated_file_name,
    normalize_newlines,
    null_word,
    previous_week_start,
    replace_second_comma,
    strip_footer,
    underscore_file_name,
    utf8_bom_decode,
    week_text,
    whole_seconds,
)
from holdfast.functions.urls import split_url
from holdfast.functions.responses import job_response_fields, job_start_fields

__all__ = [
    "NULL_WORDS",
    "base64_decode",
    "dated_file_name",
    "job_response_fields",
    "job_start_fields",
    "normalize_newlines",
    "null_word",
    "previous_week_start",
    "replace_second_comma",
    "split_url",
    "strip_footer",
    "underscore_file_name",
    "utf8_bom_decode",
    "week_text",
    "whole_seconds",
]
