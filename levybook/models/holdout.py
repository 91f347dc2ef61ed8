"""Train/test split of labelled rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_EVERY = 5


def role(label_col: str) -> Column:
    """Assign 'score' to unlabelled rows, otherwise 'test' to every fifth `row_id` and 'train' to the rest."""
    is_test = F.col("row_id") % TEST_EVERY == 0
    return (
        F.when(F.col(label_col).isNull(), "score")
        .when(is_test, "test")
        .otherwise("train")
    )
