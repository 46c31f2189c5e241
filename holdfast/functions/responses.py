"""Fields of logged reporting-API responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.documents import json_documents, only_object


def job_response_fields(c) -> Column:
    """Struct of job id, state, file name and result URL from a raw status
    response; all null when the response is not a JSON object."""
    c = F.col(c) if isinstance(c, str) else c
    fields = "jobResult: struct<jobId: string, state: string, fileName: string, resultFileURL: string>"
    r = only_object(json_documents(c, fields), c).getField("jobResult")
    return F.struct(
        r.getField("jobId").alias("response_job_id"),
        r.getField("state").alias("state"),
        r.getField("fileName").alias("file_name"),
        r.getField("resultFileURL").alias("result_url"),
    )


def job_start_fields(c) -> Column:
    """The jobId of a raw job-start response, or null."""
    c = F.col(c) if isinstance(c, str) else c
    return only_object(json_documents(c, "jobId: string"), c).getField("jobId")
