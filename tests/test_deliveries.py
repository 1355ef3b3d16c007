"""Messages pass once, whatever batches bring their copies, and the state stays small."""

import datetime as dt
import random
import tempfile

import numpy as np

from streamlens.schemas import RAW_MESSAGE
from streamlens.session import prepare
from streamlens.streaming.deliveries import BLOCK_BITS, first_deliveries, new_places
from streamlens.streaming.sources import landed_message_stream

FAR = dt.datetime(2500, 1, 1, 0, 0, 0, 123457)


def test_each_place_is_new_once():
    rng = random.Random(5)
    seen, known = np.zeros(64, bool), set()
    for _ in range(20):
        places = [rng.randrange(64) for _ in range(rng.randrange(12))]
        want = [p not in known and p not in places[:i] for i, p in enumerate(places)]
        assert new_places(np.array(places, np.int64), seen).tolist() == want
        known.update(places)


def test_messages_pass_once_over_batches_and_restarts(spark):
    """Copies within a batch, in later batches and after a restart; block edges, early offsets, nulls and far dates."""
    prepare(spark)
    root = tempfile.mkdtemp(prefix="deliveries-")
    edge = 1 << BLOCK_BITS
    rows = {(t, p, o): (t, p, o, FAR if o == edge else None, None, f"{t}{p}-{o}" if o % 3 else None)
            for t in ("a", "b") for p in (0, 1) for o in (0, 1, edge - 1, edge, edge + 1, 2**53 + 1, 2**53 + 2)}
    rng, landed = random.Random(3), []
    for part in range(3):
        sent = rng.choices(list(rows.values()), k=20) if part < 2 else list(rows.values())
        landed += sent
        spark.createDataFrame(sent, RAW_MESSAGE).coalesce(1).write.parquet(f"{root}/landing/part{part}")
        stream = first_deliveries(landed_message_stream(spark, f"{root}/landing/*"), [f.name for f in RAW_MESSAGE])
        (stream.writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
        got = spark.read.parquet(f"{root}/out")
        assert got.schema == RAW_MESSAGE
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, set(landed)))
