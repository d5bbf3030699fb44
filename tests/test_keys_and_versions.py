"""Keys stay with a table through every replacement; readers keep the version they opened."""

import pytest

from ledgerline.plans import batches, publish


def test_a_reader_keeps_the_version_it_opened(spark, workdir):
    def checked(tables):
        return spark.createDataFrame([("a", "none", 0)], "table_name string, check_name string, violations bigint")

    publish.publish(spark, workdir, {"a": spark.range(1), "b": spark.range(2)}, checked)
    reader = publish.open_published(spark, workdir)
    assert reader.table("a").count() == 1
    publish.publish(spark, workdir, {"a": spark.range(10), "b": spark.range(20)}, checked)
    assert reader.table("b").count() == 2 and publish.read_published(spark, workdir, "b").count() == 20


def test_a_view_of_a_store_keeps_its_batches(spark, workdir):
    root = f"{workdir}/store"
    batches.create_store(spark, root, {"a": [["id"]], "b": [["id"]]})
    assert batches.append_batch(spark, root, {"a": spark.range(3), "b": spark.range(3)}) == ({"a": 3, "b": 3}, 0)
    view = batches.open_store(spark, root)
    assert batches.append_batch(spark, root, {"a": spark.range(3, 5), "b": spark.range(2, 4)})[1] == 1
    assert batches.append_batch(spark, root, {"a": spark.range(3, 5), "b": spark.range(3, 9)})[1] == 0
    assert (view.table("a").count(), view.table("b").count()) == (3, 3)
    assert batches.read_stored(spark, root, "b").count() == 9
