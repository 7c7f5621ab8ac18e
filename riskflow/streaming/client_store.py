"""A stored table of one row per client, updated in place by batches of changed rows.

The table is cut into buckets by a hash of ``client_id``.  An update rewrites only the
buckets that hold a changed client, into new files, and then switches the manifest, which
names the version of each bucket that is current.  Reading takes one scan of the current
files, however many updates there were.

Updates are numbered.  Applying one again after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.sources.manifest import read_manifest, switch_manifest

BUCKETS = 64


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("client_id"), F.lit(buckets)).cast("int")


def _store(rows: DataFrame, root: str, manifest: dict, version: int) -> None:
    """Write ``rows`` as the new content of the buckets they fall in, then publish them."""
    spark, versions = rows.sparkSession, list(manifest["versions"])
    path = f"{root}/version={version}"
    (rows.withColumn("bucket", _bucket(len(versions))).repartition(len(versions), "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))
    written = spark.read.schema("bucket int").parquet(path).distinct().collect()
    for row in written:
        versions[row["bucket"]] = version
    switch_manifest(spark, f"{root}/manifest", manifest | {"version": version, "versions": versions})


def _read(spark: SparkSession, root: str, manifest: dict, buckets: Iterable[int]) -> DataFrame:
    paths = [f"{root}/version={manifest['versions'][b]}/bucket={b}" for b in buckets
             if manifest["versions"][b] is not None]
    schema = manifest["schema"]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def create(rows: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Store ``rows`` (one per ``client_id``) as the table's first version, unless it exists.

    With more clients, take more buckets: an update rewrites whole buckets.
    """
    if read_manifest(rows.sparkSession, f"{root}/manifest") is None:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        _store(rows, root, {"schema": schema, "versions": [None] * buckets}, 0)


def read(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of the table."""
    manifest = read_manifest(spark, f"{root}/manifest")
    return _read(spark, root, manifest, range(len(manifest["versions"])))


def version(spark: SparkSession, root: str) -> int:
    """Number of the last update that was applied; 0 before the first."""
    return read_manifest(spark, f"{root}/manifest")["version"]


def update(changed: DataFrame, root: str, number: int) -> None:
    """Replace the rows of the clients in ``changed``; clients that the table lacks are ignored.

    ``number`` counts updates from 1.  An update that was applied before is skipped, and one
    that is older than the last shows that the caller lost its place: it raises.
    """
    spark = changed.sparkSession
    manifest = read_manifest(spark, f"{root}/manifest")
    if number <= manifest["version"]:
        if number < manifest["version"]:
            raise ValueError(f"update {number} comes after update {manifest['version']} of {root}")
        return
    touched = [r["bucket"] for r in changed.select(_bucket(len(manifest["versions"])).alias("bucket")).distinct().collect()]
    if not touched:
        return
    old = _read(spark, root, manifest, touched)
    values = [c for c in old.columns if c != "client_id"]
    new = changed.select("client_id", F.struct(*values).alias("_new"))
    merged = old.join(new, "client_id", "left").select("client_id", *[
        F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col("_new")[c]).alias(c) for c in values])
    _store(merged, root, manifest, number)
