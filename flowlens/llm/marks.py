"""Join small integer flags onto documents, avoiding a shuffle of the text where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, shiftright

from flowlens.runtime import BROADCAST_ROWS, collect_if_small

# Maximum number of 64-bit words of bit-packed marks to broadcast.
MAX_WORDS = BROADCAST_ROWS


def with_marks(df: DataFrame, marks: DataFrame, max_mark: int = 1) -> DataFrame:
    """Add a `mark` from 0 to `max_mark` by joining on `key`; unmatched keys default to 0.

    `marks` is a materialized table of `key` and `mark` that may contain duplicate rows. Marks for
    up to 64 consecutive keys are bit-packed into one word and broadcast. Falls back to a shuffle
    join only if the packed table is still too large to broadcast.
    """
    bits = max(max_mark.bit_length(), 1)
    slot_bits = (64 // bits).bit_length() - 1
    word_id = shiftright("key", slot_bits).alias("word")
    offset = f"int(key & {2**slot_bits - 1}) * {bits}"
    packed = marks.groupBy(word_id).agg(
        expr(f"bit_or(shiftleft(bigint(mark), {offset})) AS mark")
    )
    if (lookup := collect_if_small(packed, MAX_WORDS)) is None:
        joined = df.join(
            marks.groupBy("key").agg(F.max("mark").alias("mark")), "key", "left"
        )
        return joined.withColumn("mark", expr("nvl(int(mark), 0)"))
    lookup = broadcast(df.sparkSession.createDataFrame(lookup, packed.schema))
    joined = df.select("*", word_id).join(lookup, "word", "left").drop("word")
    unpack_expr = f"shiftright(mark, {offset}) & {2**bits - 1}"
    return joined.withColumn("mark", expr(f"nvl(int({unpack_expr}), 0)"))
