"""Checkpoint the steps of a job as temporary tables in the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.runtime import session_settings, shared_folder
from tallyport.storage import ManagedFolder

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Steps:
    """Truncates a job's lineage at each step and cleans up obsolete shuffle files and tables.

    Losing an executor recomputes at most the current step, and disk usage depends on the largest
    steps rather than the sum of all steps. Only folders written by this instance are deleted.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def advance(self, df: DataFrame, keep: Sequence[DataFrame] = ()) -> DataFrame:
        """Checkpoint ``df`` and read it back, deleting earlier checkpoints not in ``keep``.

        If the write fails, its partial output is removed and all earlier checkpoints stay readable.
        """
        spark = df.sparkSession
        folder = ManagedFolder(spark, shared_folder(spark))
        try:
            with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
                df.write.parquet(folder.path)
        except Exception:
            folder.remove()
            raise
        for obsolete_df in self._folders.keys() - set(keep):
            self._folders.pop(obsolete_df).remove()
        checkpointed_df = spark.read.schema(df.schema).parquet(folder.path)
        self._folders[checkpointed_df] = folder
        return checkpointed_df
