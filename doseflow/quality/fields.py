"""Field-level profiling of the feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    pmod,
    struct,
    trim,
    when,
    xxhash64,
)

from doseflow.model import FEED_FIELDS
from doseflow.operators.counts import count_by, share
from doseflow.operators.frames import create_literal_df, union_all

HIGH_CARDINALITY_FIELDS = (
    "codigo_documento",
    "codigo_paciente",
    "codigo_cnes_estabelecimento",
    "codigo_lote_vacina",
    "numero_cep_paciente",
)

_BUCKETS_PER_FREQUENT_VALUE = 20


def profile(feed: DataFrame) -> DataFrame:
    """Profile each field: null, blank and distinct counts, max length and most frequent value."""
    unpivoted_df = feed.unpivot([], list(FEED_FIELDS), "field", "value")
    zero_counts = create_literal_df(
        feed.sparkSession,
        [(name, 0) for name in FEED_FIELDS],
        "field string, records bigint",
    )
    value_counts = union_all(
        [count_by(unpivoted_df, "field", "value", name="records"), zero_counts]
    )

    value = col("value")
    record_count = col("records")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-record_count).alias("rank"), value))
    )
    return value_counts.groupBy("field").agg(
        F.sum(when(value.isNull(), record_count)).alias("null_values"),
        F.sum(when(trim(value) == "", record_count).otherwise(0)).alias("blank_values"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_chars"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rank"]).alias("top_count"),
    )


def frequent_values(
    feed: DataFrame,
    fields: Sequence[str] = HIGH_CARDINALITY_FIELDS,
    min_share: float = 0.005,
) -> DataFrame:
    """Return the values that occur in at least `min_share` of the records, with exact counts.

    Counting every value would shuffle every document ID, so the first pass counts records per hash
    bucket. A frequent value always falls in a frequent bucket, so the second pass only counts the
    values in those buckets. Each field has at most 1/`min_share` frequent buckets.
    """
    if not 1e-4 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0001 and 1")
    num_buckets = int(_BUCKETS_PER_FREQUENT_VALUE / min_share)
    unpivoted_df = feed.unpivot([], list(fields), "field", "valor").withColumn(
        "bucket", pmod(xxhash64("valor"), num_buckets)
    )
    frequent_buckets = (
        count_by(unpivoted_df, "field", "bucket", name="records")
        .withColumn("share", share("records", "field"))
        .filter(col("share") >= min_share)
    )
    candidates_df = unpivoted_df.dropna(subset="valor").join(
        broadcast(frequent_buckets), ["field", "bucket"], "left_semi"
    )
    value_counts = count_by(candidates_df, "field", "valor", name="records")
    return value_counts.filter(
        col("records") / feed.agg(count("*")).scalar() >= min_share
    )
