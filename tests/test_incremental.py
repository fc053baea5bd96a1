"""The incrementally maintained crimes store always equals a full rebuild."""

import os
import random

from pyspark.sql import functions as F

from crimescope.operators.reconcile import build_crimes
from crimescope.plans import incremental
from crimescope.plans.incremental import OUTCOME_LOG_SCHEMA, STREET_LOG_SCHEMA, CrimesStore
from crimescope.plans.logtable import write_batch
from crimescope.plans.workspace import stored
from crimescope.sources.tables import OUTCOME_TABLE, STREET_TABLE, outcomes_from_table, read_table, street_from_table
from tests.helpers import stored_size


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def feeds(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    street = street_from_table(read_table(spark, tables, STREET_TABLE), keep_source=True)
    outcomes = outcomes_from_table(read_table(spark, tables, OUTCOME_TABLE), keep_source=True)
    return street, outcomes


def test_batches_in_any_split_equal_full_rebuild(spark, data_dir, tmp_root):
    street, outcomes = feeds(spark, data_dir)
    want = bag(build_crimes(street, outcomes))
    files = sorted(r[0] for r in street.select("source_file").union(outcomes.select("source_file")).distinct().collect())
    rng = random.Random(5)
    rng.shuffle(files)
    cut = [files[: len(files) // 3], files[len(files) // 3: 2 * len(files) // 3], files[2 * len(files) // 3:]]
    store = CrimesStore(spark, os.path.join(tmp_root, "store"))
    for batch, chunk in enumerate(cut):
        pick = F.col("source_file").isin(chunk)
        store.apply(street.where(pick), outcomes.where(pick), batch)
    assert bag(store.current()) == want
    # Running the last batch again changes nothing.
    pick = F.col("source_file").isin(cut[-1])
    store.apply(street.where(pick), outcomes.where(pick), 2)
    assert bag(store.current()) == want


def test_new_files_only_and_redelivery(spark, data_dir, tmp_root):
    street, outcomes = feeds(spark, data_dir)
    store = CrimesStore(spark, os.path.join(tmp_root, "store"))
    early = F.col("published_at") < F.lit("2021-06-01").cast("timestamp")
    store.apply(street.where(early), outcomes.where(early), 0)
    store.apply_new_files(street, outcomes, 1)
    assert bag(store.current()) == bag(build_crimes(street, outcomes))
    target = street.select("source_file").first()[0]
    copy = street.where(F.col("source_file") == target).where(F.col("crimeType").isNotNull())
    copy = copy.withColumn("lastOutcome", F.lit("Republished"))
    no_outcomes = outcomes.where(F.lit(False))
    store.apply(copy, no_outcomes, 2)
    store.apply(copy, no_outcomes, 3)
    changed = street.where(F.col("source_file") != target).unionByName(copy)
    assert bag(store.current()) == bag(build_crimes(changed, outcomes))


def test_csv_tree_ingested_in_two_steps(spark, tmp_root):
    from crimescope.plans import jobs
    from tests.test_feeds_and_ingest import OUT_HEAD, STREET_HEAD, outcome_line, street_line, write

    root = os.path.join(tmp_root, "feeds")
    write(root, "2018-01/2018-01-kent-street.csv", [STREET_HEAD, street_line("a", "Drugs", "x"), street_line("", "ASB", "")])
    write(root, "2018-01/2018-01-kent-outcomes.csv", [OUT_HEAD, outcome_line("a", "y")])
    store = CrimesStore(spark, os.path.join(tmp_root, "store"))
    store.apply_new_csv_files(root, 0)
    # A later month: a new incident, and a later outcome for the old one.
    write(root, "2018-02/2018-02-kent-street.csv", [STREET_HEAD, street_line("b", "Burglary", "x", month="2018-02")])
    write(root, "2018-02/2018-02-kent-outcomes.csv", [OUT_HEAD, outcome_line("a", "z", "2018-02")])
    store.apply_new_csv_files(root, 1)
    store.apply_new_csv_files(root, 2)  # nothing new: changes nothing
    full = jobs.ingest_crimes(spark, root, os.path.join(tmp_root, "full"))
    assert bag(store.current()) == bag(full)
    assert len(bag(full)) == 4


def test_compaction_keeps_the_table_and_later_batches(spark, data_dir, tmp_root):
    street, outcomes = feeds(spark, data_dir)
    files = sorted(r[0] for r in street.select("source_file").union(outcomes.select("source_file")).distinct().collect())
    half = len(files) // 2
    store = CrimesStore(spark, os.path.join(tmp_root, "store"))
    first = F.col("source_file").isin(files[:half])
    store.apply(street.where(first), outcomes.where(first), 0)
    before = bag(store.current())
    store.compact(1)
    assert store.base() == 1
    assert bag(store.current()) == before
    rest = F.col("source_file").isin(files[half:])
    store.apply(street.where(rest), outcomes.where(rest), 2)
    assert bag(store.current()) == bag(build_crimes(street, outcomes))


def test_redelivered_file_without_rows_takes_its_rows_away(spark, tmp_root):
    store = CrimesStore(spark, os.path.join(tmp_root, "emptied"))
    # Made up for the test.
    columns = "crimeId string, districtName string, latitude string, longitude string, crimeType string, lastOutcome string, source_file string"
    street = spark.createDataFrame([("a", "kent", "1", "2", "Drugs", None, "f1"), (None, "kent", "1", "2", "ASB", None, "f1"), ("b", "kent", "1", "2", "Drugs", None, "f2")], columns)
    none = street.where("false")
    store.apply(street, none, 0)
    store.apply(none, none, 1, spark.createDataFrame([("f1", "street")], "source_file string, feed string"))
    assert [r.crimeId for r in store.current().collect()] == ["b"]
    assert {r[0] for r in store.ingested_files().collect()} == {"f1", "f2"}


def test_listed_files_without_rows_are_recorded(spark, tmp_root):
    store = CrimesStore(spark, f"{tmp_root}/store")
    none = lambda schema: spark.createDataFrame([], schema)
    street = spark.createDataFrame([("a", "port ash", None, None, "theft", "open", "2021-01/full.csv")], STREET_LOG_SCHEMA)
    listing = spark.createDataFrame([("2021-01/full.csv", "street"), ("2021-01/empty.csv", "street")], "source_file string, feed string")
    store.apply_new_files(street, none(OUTCOME_LOG_SCHEMA), 0, listing)
    assert {r[0] for r in store.ingested_files().collect()} == {"2021-01/full.csv", "2021-01/empty.csv"}
    # A second look finds nothing new.
    store.apply_new_files(street, none(OUTCOME_LOG_SCHEMA), 1, listing)
    assert store.current().count() == 1


def test_logs_are_not_shuffled_to_find_the_rows_of_files(spark, data_dir, tmp_root):
    street, outcomes = feeds(spark, data_dir)
    store = CrimesStore(spark, os.path.join(tmp_root, "store"))
    store.apply(street, outcomes, 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = store._current("street", STREET_LOG_SCHEMA, store.deliveries(), 1)
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_touched_incidents_are_passed_on_as_hashes(spark, data_dir, tmp_root, monkeypatch):
    """Their whole ids would be written, and shuffled with each log, for every batch."""
    street, outcomes = feeds(spark, data_dir)
    kept = {}
    monkeypatch.setattr(incremental, "stored", lambda df, name: kept.update({name: df.dtypes}) or stored(df, name))
    store = CrimesStore(spark, os.path.join(tmp_root, "store"))
    store.apply(street, outcomes.where(F.lit(False)), 0)
    store.apply(street.where(F.lit(False)), outcomes, 1)
    assert kept["touched-keys"] == [("_touched", "bigint")]
    assert bag(store.current()) == bag(build_crimes(street, outcomes))


def test_random_ids_in_logs_take_little_more_than_half_their_length(spark, tmp_root):
    assert stored_size(lambda ids, path: write_batch(ids, path, 0), spark, tmp_root) < 0.75 * 64 * 20000
