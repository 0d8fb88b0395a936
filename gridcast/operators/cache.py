"""Replay of a request log against a forecast cache with a fixed lifetime."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["cell_id", "prediction_date", "horizon_days"]


def replay_cache(requests: DataFrame, ttl_seconds: int = 3600) -> DataFrame:
    """(request_id, cell_id, received_at, is_hit, computed_for) for each request.

    Requests need the same forecast if they agree in ``KEY``. One is a hit if that forecast was
    computed less than ``ttl_seconds`` before; a hit doesn't prolong its life. Each forecast's
    requests pass through a task in order of arrival, which keeps no more than the last
    computation, so a forecast in great demand takes time there but no memory.
    """
    life = pd.Timedelta(seconds=ttl_seconds)

    def run(frames):
        key = computed_at = computed_for = None
        for frame in frames:
            answers = []
            for *asked, at, request in zip(*[frame[c] for c in KEY], frame["received_at"], frame["request_id"]):
                if asked != key or at - computed_at >= life:
                    key, computed_at, computed_for = asked, at, request
                answers.append(computed_for)
            yield pd.DataFrame({"request_id": frame["request_id"], "cell_id": frame["cell_id"], "received_at": frame["received_at"],
                                "is_hit": frame["request_id"] != pd.Series(answers, frame.index, dtype="int64"), "computed_for": answers})

    return (requests.select(*KEY, "received_at", "request_id").repartition(*KEY).sortWithinPartitions(*KEY, "received_at", "request_id")
            .mapInPandas(run, "request_id long, cell_id int, received_at timestamp_ntz, is_hit boolean, computed_for long"))
