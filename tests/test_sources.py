"""Test table schemas, run directories, catalog registration and the checkpoint directory."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbstone import runtime
from curbstone.errors import ConfigurationError, IntegrityError, SchemaError
from curbstone.sources import mixed_parquet
from curbstone.sources.catalog import publish_table
from curbstone.sources.tables import RAW_TRIPS
from tests.support import rows_of, stopping_after


def test_load_allows_only_optional_columns_to_be_missing(spark, sample, tmp_path):
    raw_df = RAW_TRIPS.read(spark, sample)
    raw_df.drop("extra").write.orc(str(tmp_path / "lean"))
    raw_df.drop("tip_amount").write.parquet(str(tmp_path / "broken"))
    assert (
        RAW_TRIPS.load(spark, str(tmp_path / "lean"), "orc").count() == raw_df.count()
    )
    with pytest.raises(SchemaError, match="broken lacks .* tip_amount"):
        RAW_TRIPS.load(spark, str(tmp_path / "broken"))


def test_runs_support_overwrite_and_append_semantics(spark, store):
    assert rows_of(store.latest("ids", "id bigint")) == []
    store.replace("ids", spark.range(2))
    store.replace("ids", spark.range(2, 3))
    store.replace("other", spark.range(9))
    assert rows_of(store.latest("ids", "id bigint")) == [(2,)]
    assert rows_of(store.appended("ids", "id bigint")) == [(0,), (1,), (2,)]


def test_interrupted_run_is_not_visible_to_readers(spark, store):
    store.replace("ids", spark.range(1))
    with stopping_after("ids"):
        store.replace("ids", spark.range(5))
    assert rows_of(store.latest("ids", "id bigint")) == [(0,)]
    assert rows_of(store.appended("ids", "id bigint")) == [(0,)]


def test_run_is_not_committed_after_concurrent_write(spark, store):
    with pytest.raises(IntegrityError, match="another writer"), store.run(
        "slow"
    ) as slow_run:
        slow_run.write("ids", spark.range(5))
        store.replace("ids", spark.range(1))
    assert rows_of(store.appended("ids", "id bigint")) == [(0,)]


def test_republishing_table_replaces_its_rows(spark, store):
    for count in (3, 1):
        with store.run("publish") as run:
            df = run.write("ids", spark.range(count))
        publish_table(spark, "published_ids", run.path("ids"), df.schema)
        assert spark.sql("SELECT * FROM published_ids").count() == count


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark).startswith(
        runtime.get_checkpoint_dir(spark) + "/"
    )
    assert runtime.new_scratch_path(spark) != runtime.new_scratch_path(spark)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_broadcast_threshold_respects_disabled_auto_broadcast(spark):
    with runtime.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert runtime.get_broadcast_threshold(spark) < 0
    assert runtime.get_broadcast_threshold(spark) == 64 * 2**20


@pytest.mark.parametrize(
    ("store_uri", "footers"), [("file:", 2), ("viewfs://landing", 40)]
)
def test_executors_read_footers_when_supported(
    spark, tmp_path, monkeypatch, store_uri, footers
):
    for n in range(40):
        ids = pa.array([n], pa.int64() if n % 2 else pa.int32())
        pq.write_table(pa.table({"id": ids}), tmp_path / f"day [{n:02}] %41.parquet")
    driver_reads = []
    read_schema = mixed_parquet._layout_reader(spark)

    def read_schema_spy(path):
        driver_reads.append(path)
        return read_schema(path)

    monkeypatch.setattr(mixed_parquet, "_layout_reader", lambda _: read_schema_spy)
    mount_conf = {f"fs.viewfs.mounttable.landing.link.{tmp_path}": tmp_path.as_uri()}
    with runtime.settings(spark, mount_conf):
        schema_groups = mixed_parquet.read_by_schema(spark, f"{store_uri}{tmp_path}")
        actual = [rows_of(df) for df in schema_groups.values()]
    assert actual == [[(n,) for n in range(start, 40, 2)] for start in (0, 1)]
    assert len(driver_reads) == footers
