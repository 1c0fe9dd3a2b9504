"""Tables that a job writes for itself."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from staffline.operators.ranking import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and
    read it from there: compressed, and read by column."""
    folder = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
