"""Writing the labelled corpus and keeping it current as files land.

The corpus is stored as Parquet partitioned by ``recording_id`` in a shared
folder that belongs to the input folder. Rows are shuffled by recording and
line block before the write, so a long recording is written by several tasks in
bounded files. A rerun replaces the partitions of the recordings it writes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast import workspace
from sensorcast.operators import catalog, labelling
from sensorcast.operators.catalog import version_order
from sensorcast.operators.samples import SAMPLE_KEY, join_recordings
from sensorcast.plans import duckdb_sql as sql
from sensorcast.schema import CHANNELS
from sensorcast.sources import tables
from sensorcast.streaming.runner import BATCH_ID, read_batches, write_batch_partition

# Rows of one recording written by one task; bounds file size for long recordings.
LINES_PER_FILE = 1 << 20

CLASS_COLUMNS = ("recording_id", "file_path", "line_no", "rotations", "label", *CHANNELS)
REGRESSION_COLUMNS = ("recording_id", "file_path", "line_no", "label", *CHANNELS)


def write_partitioned_corpus(rows: DataFrame, path: str) -> None:
    """Writes ``rows`` as Parquet partitioned by ``recording_id``, replacing the recordings that they hold."""
    (
        rows.repartition("recording_id", F.floor(F.col("line_no") / LINES_PER_FILE))
        .sortWithinPartitions("recording_id", "line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", LINES_PER_FILE)
        .partitionBy("recording_id")
        .parquet(path)
    )


def read_corpus(spark: SparkSession, path: str, rows: DataFrame, recordings: DataFrame) -> DataFrame:
    """The given recordings from a corpus written by ``write_partitioned_corpus``, with the columns of ``rows``.

    Partitions of recordings that are no longer in force stay on disk and are not read.
    """
    columns = rows.columns
    try:
        df = spark.read.schema(rows.schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], rows.schema)
    df = df.join(recordings.select("recording_id"), "recording_id", "left_semi")
    return df.select(*[F.col(c).cast("bigint").alias(c) if c == "recording_id" else F.col(c) for c in columns])


def write_quarantine(files: DataFrame, path: str) -> None:
    """Writes the recording files with unreadable names and the reason."""
    catalog.bad_names(files).write.mode("overwrite").parquet(path)


def label_corpus(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, regression: bool = False
) -> DataFrame:
    """Labels every distinct sample of the current, validly named recordings and writes the corpus.

    Returns the corpus as read back from ``out_dir``.
    """
    files = tables.sensor_files(spark, tables_dir)
    samples = tables.raw_samples(spark, tables_dir)
    kind = "regression_corpus" if regression else "labelled_corpus"
    out_dir = out_dir or workspace.stable_dir(spark, kind, workspace.fingerprint(tables_dir))
    rows = labelling.corpus_samples(files, samples)
    if regression:
        rows = rows.select(*SAMPLE_KEY, "file_path", F.col("rotations").cast("double").alias("label"), *CHANNELS)
        columns = REGRESSION_COLUMNS
    else:
        columns = CLASS_COLUMNS
    rows = rows.select(*columns)
    write_partitioned_corpus(rows, f"{out_dir}/corpus")
    write_quarantine(files, f"{out_dir}/quarantine")
    return read_corpus(spark, f"{out_dir}/corpus", rows, catalog.current_recordings(files))


def label_corpus_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled corpus: every distinct sample of each current, validly named recording with its class."""
    return label_corpus(spark, tables_dir)


def label_corpus_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regression corpus: every distinct sample with its rotation count as a number."""
    return label_corpus(spark, tables_dir, regression=True)


def versions_in_force(arrivals: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Merges landed file versions into the versions in force, keyed by ``file_path``.

    ``arrivals`` and ``state`` carry recording_id, file_path, landed_at and
    checksum. A path's versions are taken in (landed_at, recording_id) order: a
    new version replaces the one in force unless both checksums are non-null
    and equal. The version in force is therefore the first of the final run of
    equal non-null checksums, or the last arrival when its checksum is null.
    Computed with aggregations only, so a path with many versions is combined
    map-side; merging the result with later arrivals gives the same as merging
    all arrivals at once, and merging an arrival twice changes nothing.
    """
    cols = ["recording_id", "file_path", "landed_at", "checksum"]
    rows = arrivals.select(*cols)
    if state is not None:
        rows = rows.unionByName(state.select(*cols))
    rows = rows.dropDuplicates(["recording_id"]).withColumn("order", version_order())
    last = rows.groupBy("file_path").agg(
        F.max_by("checksum", "order").alias("last_checksum"), F.max("order").alias("last_order")
    )
    with_last = rows.join(last, "file_path")
    breaks = (
        with_last.where(
            F.col("checksum").isNull()
            | F.col("last_checksum").isNull()
            | (F.col("checksum") != F.col("last_checksum"))
        )
        .groupBy("file_path")
        .agg(F.max("order").alias("break_order"))
    )
    after_break = with_last.join(breaks, "file_path", "left").where(
        F.col("break_order").isNull() | (F.col("order") > F.col("break_order")) | (F.col("order") == F.col("last_order"))
    )
    chosen = after_break.groupBy("file_path").agg(
        F.min_by(F.struct(*cols), F.struct(F.col("order") == F.col("last_order"), F.col("order"))).alias("v")
    )
    return chosen.select(*[F.col(f"v.{c}").alias(c) for c in cols])


def refresh_arrivals(files: DataFrame) -> DataFrame:
    """Arrivals that can change the corpus: ``.json`` versions with readable names."""
    return catalog.labelled_recordings(files).join(files.select("recording_id", "checksum"), "recording_id")


def refreshed_corpus(in_force: DataFrame, files: DataFrame, samples: DataFrame) -> DataFrame:
    """Corpus rows of the versions in force: file_path, recording_id, line_no, label and the channels."""
    recs = in_force.select("file_path", "recording_id").join(
        catalog.labelled_recordings(files).select("recording_id", "label"), "recording_id"
    )
    rows = join_recordings(samples.select(*SAMPLE_KEY, *CHANNELS), recs, distinct=True)
    return rows.select("file_path", "recording_id", "line_no", "label", *CHANNELS)


def refresh_labelled_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges the landed versions into the stored corpus: new paths inserted, re-uploads replaced, unchanged
    re-uploads (same checksum) left alone, bad names quarantined.

    Only recordings that came into force since the last run are read and
    written. The versions in force are stored last, as a new run, so a run that
    fails is simply repeated by the next one.
    """
    files, samples = tables.sensor_files(spark, tables_dir), tables.raw_samples(spark, tables_dir)
    out_dir = out_dir or workspace.stable_dir(spark, "refreshed_corpus", workspace.fingerprint(tables_dir))
    arrivals = refresh_arrivals(files)
    runs = read_batches(spark, f"{out_dir}/in_force", versions_in_force(arrivals).schema)
    last = runs.agg(F.max(BATCH_ID)).first()[0]
    known = runs.where(F.col(BATCH_ID) == F.lit(last)).drop(BATCH_ID) if last is not None else None
    merged = versions_in_force(arrivals, known)
    changed = merged if known is None else merged.join(known.select("recording_id"), "recording_id", "left_anti")
    if not changed.isEmpty():
        write_partitioned_corpus(refreshed_corpus(changed, files, samples), f"{out_dir}/corpus")
        last = 0 if last is None else last + 1
        write_batch_partition(merged, last, f"{out_dir}/in_force")
    write_quarantine(files, f"{out_dir}/quarantine")
    in_force = read_batches(spark, f"{out_dir}/in_force", merged.schema).where(F.col(BATCH_ID) == F.lit(last))
    return read_corpus(spark, f"{out_dir}/corpus", refreshed_corpus(merged, files, samples), in_force)


# Reference SQL (DuckDB) for the jobs above.
LABEL_CORPUS_CLASSES_SQL = sql.with_prelude(
    f"SELECT recording_id, file_path, line_no, rotations, label, {sql.channels()} FROM corpus_all"
)

LABEL_CORPUS_REGRESSION_SQL = sql.with_prelude(
    f"SELECT recording_id, file_path, line_no, CAST(rotations AS DOUBLE) AS label, {sql.channels()} FROM corpus_all"
)

# Window formulation of the merge: an arrival is skipped when its checksum equals the previous one's.
REFRESH_LABELLED_CORPUS_SQL = sql.with_prelude_and(
    """
arr AS (SELECT v.recording_id, v.file_path, v.landed_at, f.checksum, v.label
        FROM valid v JOIN sensor_files f USING (recording_id)),
seq AS (SELECT *, lag(checksum) OVER (PARTITION BY file_path ORDER BY landed_at, recording_id) AS prev FROM arr),
kept AS (SELECT * FROM seq WHERE NOT (checksum IS NOT NULL AND prev IS NOT NULL AND checksum = prev)),
in_force AS (SELECT * FROM kept
             QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, recording_id DESC) = 1)
""",
    f"""
SELECT f.file_path, s.recording_id, s.line_no, f.label, {sql.channels('s.')}
FROM raw_samples s JOIN in_force f USING (recording_id)
QUALIFY row_number() OVER (PARTITION BY s.recording_id, s.line_no) = 1
""",
)
