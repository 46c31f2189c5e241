"""DataFrame operators: report decoding and parsing, validation, column
transforms, job-log and warehouse analytics."""
