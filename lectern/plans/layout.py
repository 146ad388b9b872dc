"""Physical layouts of the large tables for faster reads.

Nearly every engagement query filters marks by ``interaction_kind``; writing
the table partitioned by it turns those filters into partition pruning, so a
query on list reactions never reads the text marks. Within each kind the rows
are clustered by ``target_id``, which keeps Parquet min/max statistics narrow
for lookups of one target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.session import new_snapshot_path
from lectern.sources.tables import SCHEMAS


def write_interactions_by_kind(interactions: DataFrame, files_per_kind: int = 8) -> str:
    """Write marks partitioned by kind into a new version folder and return its path.

    Rows are hash-distributed on (kind, target) into ``files_per_kind`` buckets
    per kind, so a hot target cannot make one file hold a whole kind.
    """
    spark = interactions.sparkSession
    path = new_snapshot_path(spark, "interactions_by_kind")
    bucket = F.pmod(F.xxhash64("target_id", "interaction_id"), F.lit(files_per_kind))
    (interactions.repartition("interaction_kind", bucket)
     .sortWithinPartitions("interaction_kind", "target_id")
     .write.mode("errorifexists").partitionBy("interaction_kind").parquet(path))
    return path


def read_interactions_by_kind(spark: SparkSession, path: str) -> DataFrame:
    """Marks written by ``write_interactions_by_kind``, with the declared column order."""
    schema = SCHEMAS["interactions"]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
