"""Current labels from a log of (possibly repeated) label assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_labels(labels: DataFrame, key: str = "file_id", label: str = "topic",
                  at: str = "labeled_at") -> DataFrame:
    """``(key, label)``: each key's latest label; ties go to the smallest label.

    A key carries only a handful of label rows, so ranking within the key
    is cheap.
    """
    w = Window.partitionBy(key).orderBy(F.desc(at), F.asc(label))
    return (labels.where(F.col(key).isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).select(key, label))
