"""A crimes table kept current as feed files are delivered, redelivered or
streamed in, without rebuilding it from all files.

The store keeps four batch logs (see ``plans.logtable``):

* ``street`` and ``outcomes``: the feed rows of every delivered file, in the
  batch that delivered it. A delivery may come in parts over several batches;
  a file's current rows are those since the first part of its latest delivery,
  so a redelivered file replaces its earlier copy.
* ``files``: which files each batch delivered, files without rows included,
  and the batch in which that delivery began. It is written last and acts as
  the batch's commit record: readers ignore batches it does not list.
* ``crimes``: reconciled rows. Rows with an id are rewritten per incident key
  (id and district): a batch rebuilds exactly the keys its files touch, from
  the current street and outcome rows of those keys, and a key's rows are
  those of the latest batch that rebuilt it (a key left without rows gets a
  tombstone). Rows without an id belong to their file's delivery.

Applying a batch reads earlier batches only, so running the same batch again
after a stop replaces what the first attempt wrote and never doubles rows.
The result always equals a full reconciliation of all current file copies.

Lists of files, one short row per file, are broadcast: joined to a log by its
file they would otherwise cost a shuffle of the whole log.

``compact`` rewrites the current state of every log as one batch and records
it as the base: readers prune all batches before the base by partition. That
spares superseded rows; the current rows, one copy of the whole table, are
still read by every batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from crimescope.operators.reconcile import JOIN_KEYS, join_outcomes
from crimescope.plans.logtable import BATCH, latest_rows, read_log, write_batch
from crimescope.plans.workspace import stored
from crimescope.schemas import CRIMES_COLUMNS

_TEXT = StringType()
STREET_LOG_SCHEMA = StructType([StructField(c, _TEXT) for c in (
    "crimeId", "districtName", "latitude", "longitude", "crimeType", "lastOutcome", "source_file")])
OUTCOME_LOG_SCHEMA = StructType([StructField(c, _TEXT) for c in (
    "crimeId", "districtName", "lastOutcome", "source_file")])
FILES_LOG_SCHEMA = StructType([
    StructField("source_file", _TEXT), StructField("feed", _TEXT),
    StructField("published_at", TimestampType()), StructField("since", LongType()),
])
BASE_LOG_SCHEMA = StructType([StructField("base", BooleanType())])
CRIMES_LOG_SCHEMA = StructType(
    [StructField(c, _TEXT) for c in CRIMES_COLUMNS]
    + [StructField("source_file", _TEXT), StructField("tombstone", BooleanType())]
)


def street_for_store(street: DataFrame) -> DataFrame:
    """Feed-shaped street rows (with ``source_file``) reduced to what the store keeps."""
    return street.select(*[f.name for f in STREET_LOG_SCHEMA.fields])


def outcomes_for_store(outcomes: DataFrame) -> DataFrame:
    """Feed-shaped outcome rows (with ``source_file``) reduced to what the store keeps."""
    return outcomes.select(*[f.name for f in OUTCOME_LOG_SCHEMA.fields])


def _files_of(street: DataFrame, outcomes: DataFrame, *columns: str) -> DataFrame:
    """File and feed of every row, with further ``columns``."""
    return street.select("source_file", F.lit("street").alias("feed"), *columns).unionByName(
        outcomes.select("source_file", F.lit("outcomes").alias("feed"), *columns)
    )


class CrimesStore:
    """The crimes table under ``path``, maintained batch by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._pinned_base = None

    def base(self) -> int:
        """The batch of the last compaction (-1 before any)."""
        found = read_log(self.spark, f"{self.path}/base", BASE_LOG_SCHEMA).agg(F.max(BATCH)).first()[0]
        return -1 if found is None else found

    def _log(self, name, schema):
        # A literal bound, so batches before the base are pruned by partition.
        base = self._pinned_base if self._pinned_base is not None else self.base()
        return read_log(self.spark, f"{self.path}/{name}", schema).where(F.col(BATCH) >= base)

    def deliveries(self, before_batch=None) -> DataFrame:
        """Each file's latest committed delivery: when it was published (null if
        not told) and the batch since which its rows count."""
        files = self._log("files", FILES_LOG_SCHEMA)
        if before_batch is not None:
            files = files.where(F.col(BATCH) < before_batch)
        last = F.max(F.struct(BATCH, "published_at", "since")).alias("_last")
        return files.groupBy("source_file").agg(last).select("source_file", "_last.published_at", "_last.since")

    def _current(self, name, schema, deliveries, before_batch) -> DataFrame:
        # The static filter prunes this batch's own partition (an earlier
        # attempt's files, about to be replaced) from the scan.
        log = self._log(name, schema).where(F.col(BATCH) < before_batch)
        return self._since(log, deliveries).drop(BATCH)

    @staticmethod
    def _since(log, deliveries) -> DataFrame:
        """The log's rows that belong to the latest delivery of their file."""
        starts = F.broadcast(deliveries.select("source_file", "since"))
        return log.join(starts, "source_file").where(F.col(BATCH) >= F.col("since")).select(log.columns)

    def ingested_files(self) -> DataFrame:
        """Files the store holds, one row each."""
        return self.deliveries().select("source_file")

    def apply(self, street_new: DataFrame, outcomes_new: DataFrame, batch_id: int, files: DataFrame = None) -> None:
        """Delivers whole files: ``street_new`` and ``outcomes_new`` hold every row
        of each file they contain (feed shape plus ``source_file``).

        ``files`` (source_file, feed) names files that may have no rows; an
        empty file takes away the rows of its earlier copy."""
        named = _files_of(street_new, outcomes_new).select("source_file", "feed")
        named = named if files is None else named.unionByName(files.select("source_file", "feed"))
        delivered = named.distinct().select(
            "*", F.lit(None).cast("timestamp").alias("published_at"), F.lit(batch_id).cast("long").alias("since")
        )
        self._run(street_new, outcomes_new, delivered, batch_id)

    def apply_parts(self, street_new: DataFrame, outcomes_new: DataFrame, batch_id: int) -> None:
        """Delivers rows (feed shape plus ``source_file`` and ``published_at``) of
        files whose other rows may come in other batches.

        Rows published later than the copy held replace it, rows published at
        the same time join it, and rows of an older copy are left out."""
        street_new, outcomes_new = street_new.persist(), outcomes_new.persist()
        latest = _files_of(street_new, outcomes_new, "published_at").groupBy("source_file", "feed").agg(F.max("published_at").alias("published_at"))
        held = self.deliveries(batch_id).select("source_file", F.col("published_at").alias("_held"), F.col("since").alias("_since"))
        newer = F.col("_since").isNull() | F.coalesce(F.col("published_at") > F.col("_held"), F.lit(False))
        delivered = latest.join(held, "source_file", "left").where(newer | F.col("published_at").eqNullSafe(F.col("_held"))).select(
            "source_file", "feed", "published_at", F.when(newer, F.lit(batch_id)).otherwise(F.col("_since")).cast("long").alias("since")
        ).persist()
        accepted = F.broadcast(delivered.select("source_file", F.col("published_at").alias("_published")))
        pick = lambda rows: rows.join(accepted, "source_file").where(F.col("published_at").eqNullSafe(F.col("_published"))).select(rows.columns)
        self._run(pick(street_new), pick(outcomes_new), delivered, batch_id)
        for cached in (street_new, outcomes_new, delivered):
            cached.unpersist()

    def _run(self, street_new: DataFrame, outcomes_new: DataFrame, delivered: DataFrame, batch_id: int) -> None:
        # Every read of this batch uses one base, looked up once.
        self._pinned_base = self.base()
        try:
            self._apply(street_new, outcomes_new, delivered, batch_id)
        finally:
            self._pinned_base = None

    def _apply(self, street_new: DataFrame, outcomes_new: DataFrame, delivered: DataFrame, batch_id: int) -> None:
        street_new = street_for_store(street_new).persist()
        outcomes_new = outcomes_for_store(outcomes_new).persist()
        before = self.deliveries(batch_id)
        redelivered = F.broadcast(delivered.where(F.col("since") == batch_id).select("source_file"))
        street_now = self._current("street", STREET_LOG_SCHEMA, before, batch_id)
        outcomes_now = self._current("outcomes", OUTCOME_LOG_SCHEMA, before, batch_id)
        retired_street = street_now.join(redelivered, "source_file", "left_semi")
        retired_outcomes = outcomes_now.join(redelivered, "source_file", "left_semi")
        street_kept = street_now.join(redelivered, "source_file", "left_anti")
        outcomes_kept = outcomes_now.join(redelivered, "source_file", "left_anti")

        # A hash stands for each touched incident, an eighth of its id's size. An
        # incident that shares one is rebuilt as well, to the rows it had.
        incident = F.xxhash64(*JOIN_KEYS)
        touched = (
            street_new.select(*JOIN_KEYS)
            .unionByName(outcomes_new.select(*JOIN_KEYS))
            .unionByName(retired_street.select(*JOIN_KEYS))
            .unionByName(retired_outcomes.select(*JOIN_KEYS))
            .where(F.col("crimeId").isNotNull())
            .select(incident.alias("_touched"))
        )
        if not before.isEmpty():
            # Written, so that few touched incidents are brought to the logs, not the logs to them.
            touched = stored(touched, "touched-keys")
        of_touched = lambda rows: rows.where(F.col("crimeId").isNotNull()).join(touched, incident == F.col("_touched"), "left_semi")
        # Used twice below; keeping it saves re-reading the logs.
        keyed_street = of_touched(street_kept).unionByName(
            street_new.where(F.col("crimeId").isNotNull())
        ).persist()
        keyed_outcomes = of_touched(outcomes_kept).unionByName(
            outcomes_new.where(F.col("crimeId").isNotNull())
        )
        rebuilt = join_outcomes(keyed_street, keyed_outcomes).select(
            *CRIMES_COLUMNS, F.lit(None).cast("string").alias("source_file"), F.lit(False).alias("tombstone")
        )
        # Only incidents whose street rows a redelivery took away can be left without any.
        retired = stored(retired_street.select(*JOIN_KEYS).where(F.col("crimeId").isNotNull()).distinct(), "retired-keys")
        still_there = keyed_street.select(*JOIN_KEYS).join(retired, JOIN_KEYS, "left_semi")
        emptied = retired.join(still_there, JOIN_KEYS, "left_anti").select(
            "crimeId", "districtName", *[F.lit(None).cast("string").alias(c) for c in CRIMES_COLUMNS[2:]],
            F.lit(None).cast("string").alias("source_file"), F.lit(True).alias("tombstone"),
        )
        unkeyed = street_new.where(F.col("crimeId").isNull()).select(
            *CRIMES_COLUMNS, "source_file", F.lit(False).alias("tombstone")
        )
        write_batch(street_new, f"{self.path}/street", batch_id)
        write_batch(outcomes_new, f"{self.path}/outcomes", batch_id)
        write_batch(rebuilt.unionByName(emptied).unionByName(unkeyed), f"{self.path}/crimes", batch_id)
        write_batch(delivered, f"{self.path}/files", batch_id)
        for cached in (street_new, outcomes_new, keyed_street):
            cached.unpersist()

    def apply_new_files(self, street: DataFrame, outcomes: DataFrame, batch_id: int, listing: DataFrame = None) -> None:
        """Delivers only the files of ``street`` and ``outcomes`` that the store does not hold yet.

        ``listing`` (source_file, feed) names the files to look for; those
        without rows are recorded too, so that no later run looks again."""
        held = F.broadcast(self.deliveries(batch_id).select("source_file"))
        new = lambda rows: rows.join(held, "source_file", "left_anti")
        self.apply(new(street), new(outcomes), batch_id, None if listing is None else new(listing))

    def apply_new_csv_files(self, feed_root: str, batch_id: int) -> None:
        """Reads and delivers only the CSV files below ``feed_root`` that the
        store does not hold yet; files are matched by their path below the
        root (``<YYYY-MM>/<file name>``)."""
        from crimescope.sources.csv_feeds import (
            OUTCOMES_FEED, STREET_FEED, list_feed_files, read_outcomes_csv, read_street_csv,
        )

        # The list of held files is metadata, one short row per delivered file.
        held = {r[0] for r in self.ingested_files().collect()}

        def new(feed):
            return [p for p in list_feed_files(self.spark, feed_root, feed) if "/".join(p.split("/")[-2:]) not in held]

        empty_street = self.spark.createDataFrame([], STREET_LOG_SCHEMA)
        empty_outcomes = self.spark.createDataFrame([], OUTCOME_LOG_SCHEMA)
        street_files, outcome_files = new(STREET_FEED), new(OUTCOMES_FEED)
        street = read_street_csv(self.spark, feed_root, street_files, True) if street_files else empty_street
        outcomes = read_outcomes_csv(self.spark, feed_root, outcome_files, True) if outcome_files else empty_outcomes
        names = [("/".join(p.split("/")[-2:]), feed) for feed, found in (("street", street_files), ("outcomes", outcome_files)) for p in found]
        self.apply(street, outcomes, batch_id, self.spark.createDataFrame(names, "source_file string, feed string"))

    def _current_crimes(self, deliveries) -> DataFrame:
        last = self._log("files", FILES_LOG_SCHEMA).select(F.max(BATCH)).scalar()
        log = self._log("crimes", CRIMES_LOG_SCHEMA).where(F.col(BATCH) <= last)
        keyed = latest_rows(log.where(F.col("crimeId").isNotNull()), JOIN_KEYS).where(~F.col("tombstone"))
        unkeyed = self._since(log.where(F.col("crimeId").isNull()), deliveries)
        return keyed.unionByName(unkeyed.drop(BATCH))

    def current(self) -> DataFrame:
        """The crimes table as of the last committed batch."""
        return self._current_crimes(self.deliveries()).select(*CRIMES_COLUMNS)

    def compact(self, batch_id: int) -> None:
        """Rewrites the current state as batch ``batch_id`` and makes it the base.

        ``batch_id`` must be greater than every batch applied so far. The base
        record is written last: a compaction stopped part-way leaves the
        store as it was and can be run again.
        """
        deliveries = self.deliveries()
        street = self._current("street", STREET_LOG_SCHEMA, deliveries, batch_id)
        outcomes = self._current("outcomes", OUTCOME_LOG_SCHEMA, deliveries, batch_id)
        crimes = self._current_crimes(deliveries).select(*[f.name for f in CRIMES_LOG_SCHEMA.fields])
        feeds = self._log("files", FILES_LOG_SCHEMA).where(F.col(BATCH) < batch_id).select("source_file", "feed").distinct()
        files = feeds.join(deliveries, "source_file").select(
            "source_file", "feed", "published_at", F.lit(batch_id).cast("long").alias("since")
        )
        write_batch(street, f"{self.path}/street", batch_id)
        write_batch(outcomes, f"{self.path}/outcomes", batch_id)
        write_batch(crimes, f"{self.path}/crimes", batch_id)
        write_batch(files, f"{self.path}/files", batch_id)
        write_batch(self.spark.range(1).select(F.lit(True).alias("base")), f"{self.path}/base", batch_id)
