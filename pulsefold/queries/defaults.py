"""Default settings for queries that write output."""

import secrets

from pyspark.sql import SparkSession

from pulsefold.sinks.forms import FormStore
from pulsefold.workspace import new_folder_path

DEFAULT_UPLOADER_ID = 9001
DEFAULT_RUN_ID = "query"

# Pseudonyms derived from this secret are stable within a process but not reproducible afterwards.
EPHEMERAL_SECRET = secrets.token_bytes(32)


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if set, otherwise a new path under the shared workspace directory."""
    return out_dir or new_folder_path(spark, "output")


def get_output_store(spark: SparkSession, out_dir: str | None = None) -> FormStore:
    """Return a form store rooted at the path from `resolve_output_folder`."""
    return FormStore(spark, resolve_output_folder(spark, out_dir))
