"""Derive class labels from manually entered values."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from flowlens.schema import BENIGN, MALWARE


def binary_label(column: str) -> Column:
    """Map zero to 0 and all other values to 1, so ambiguous or null verdicts count as malware."""
    return when(col(column) == 0, BENIGN).otherwise(MALWARE)
