"""The table behind the streams: a repeated batch replaces its first attempt."""

import tempfile

from stratum.sources.store import BatchTable


def test_batches_are_replaced_and_read_as_one_table(spark):
    table = BatchTable(spark, tempfile.mkdtemp(prefix="stratum-test-log-") + "/t", "id bigint, day int, v bigint", ("day",))
    assert table.read().count() == 0 and table.read(before=5).columns == ["id", "day", "v"]
    for batch in range(4):
        table.append(spark.createDataFrame([(batch, 1, 1), (batch, None, 2)], table.schema), batch)
    table.append(spark.createDataFrame([(2, 1, 100), (2, None, 200)], table.schema), 2)
    assert sorted((r.id, r.v) for r in table.read().collect()) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 100), (2, 200), (3, 1), (3, 2)]
    assert {r.id for r in table.read(before=2).collect()} == {0, 1}
