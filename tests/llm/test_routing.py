import numpy as np
import pyarrow as pa
import pytest

from cohortframe.llm import routing
from cohortframe.llm.routing import ShuffleRouter


@pytest.mark.parametrize(("fan_out", "n_shuffles"), [(512, 1), (8, 2), (4, 3)])
def test_routes_each_record_to_its_bucket_exactly_once(
    spark, monkeypatch, fan_out, n_shuffles
):
    monkeypatch.setattr(routing, "FAN_OUT", fan_out)
    router = ShuffleRouter.to(50, ["keys"], ["halves"])
    keys = np.arange(-1000, 1000) * 2**52
    chunks = np.split(keys, 8)
    batches = [
        router.deal(
            {"keys": chunk, "halves": chunk // 2}, router.bucket_of(chunk), chunk[0]
        )
        for chunk in chunks
    ]
    batches.append(
        router.set_aside({"keys": np.array([6]), "halves": np.array([3])}, 9)
    )
    assert len(router.strides) == n_shuffles and max(map(len, batches)) <= fan_out

    def unpack_group(group):
        records = router.records(group)
        return pa.table(
            {"bucket": pa.repeat(group["bucket"][0], len(records["keys"])), **records}
        )

    grouped = router.deliver(spark.createDataFrame(pa.Table.from_batches(batches)))
    actual = grouped.applyInArrow(
        unpack_group, "bucket long, keys long, halves long"
    ).collect()
    assert sorted(actual) == sorted(
        [*zip(router.bucket_of(keys), keys, keys // 2), (9 - 2**63, 6, 3)]
    )


@pytest.mark.parametrize("n_buckets", [131_072, 13_107_200])
def test_rows_stay_packed_with_large_bucket_counts(n_buckets):
    router = ShuffleRouter.to(n_buckets, ["keys"], [])
    keys = np.arange(600_000)
    batch = router.deal({"keys": keys}, router.bucket_of(keys), 0)
    assert len(batch) <= routing.FAN_OUT and batch.nbytes < 5 * len(keys)
    assert (
        len(router.relay(pa.table(batch[:1]), *router.strides[:2])) <= routing.FAN_OUT
    )
