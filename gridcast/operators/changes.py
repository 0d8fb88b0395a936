"""Days on which a cell's level of offences changed, by exact penalised segmentation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs closer than this, relative to their size, are equal.
SAME = 1e-10


def segments(counts: np.ndarray, penalty: float) -> list[int]:
    """First positions of the runs of the cheapest segmentation of a series of counts.

    A run of n days with S offences costs -2 S ln(S / n), which is what its own Poisson rate leaves
    unexplained, and each run after the first ``penalty``. Of equally cheap ones the one with the fewest runs
    wins, then the one whose first differing change is earlier. The best segmentation up to each
    day extends a best one up to an earlier day. A start that is dearer than the best so far by
    more than the penalty saved can never catch up and is dropped, so steady series of T days take
    about T steps, others up to T^2.
    """
    total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    days = len(counts)
    log = np.log(np.maximum(np.arange(max(total[-1], days) + 1), 1)) if total[-1] < 1 << 20 else None
    best, runs, start = np.zeros(days + 1), np.zeros(days + 1, np.int64), np.zeros(days + 1, np.int64)
    best[0] = -penalty
    open_ = np.zeros(1, np.int64)

    def changes(day: int) -> list[int]:
        out = []
        while day:
            day = int(start[day])
            out.append(day)
        return out[::-1]

    for day in range(1, days + 1):
        s, n = total[day] - total[open_], day - open_
        logs = log[s] - log[n] if log is not None else np.log(np.maximum(s, 1)) - np.log(n)
        upto = best[open_] - 2 * s * logs
        cost = upto + penalty
        slack = SAME * (1 + abs(cost.min()))
        near = open_[cost <= cost.min() + slack]
        near = near[runs[near] == runs[near].min()]
        start[day] = near[0] if len(near) == 1 else min(near.tolist(), key=lambda at: [*changes(at), at])
        best[day], runs[day] = cost.min(), runs[start[day]] + 1
        open_ = np.append(open_[upto <= best[day] + slack], day)
    return changes(days)


def change_points(counts: DataFrame, penalty: float | None = None) -> DataFrame:
    """(cell_id, start_date, end_date, n_offences, mean_count): each cell's runs of equal level.

    Expects one row per cell and day without gaps. ``penalty`` is 3 ln(days) if not given. A task
    holds one cell's days, however many offences they count.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("incident_date", ignore_index=True)
        first = segments(rows["crime_count"].to_numpy(), 3 * np.log(len(rows)) if penalty is None else penalty)
        sums = np.add.reduceat(rows["crime_count"].to_numpy(), first)
        ends = np.append(first[1:], len(rows))
        return pd.DataFrame({"cell_id": rows["cell_id"].iat[0], "start_date": rows["incident_date"][first].to_numpy(),
                             "end_date": rows["incident_date"][ends - 1].to_numpy(), "n_offences": sums, "mean_count": sums / (ends - first)})

    # Given as a number, partitions aren't merged: the cells are small tables but long work.
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (counts.select("cell_id", "incident_date", F.col("crime_count").cast("long").alias("crime_count"))
            .repartition(partitions, "cell_id").groupBy("cell_id")
            .applyInPandas(run, "cell_id int, start_date date, end_date date, n_offences long, mean_count double"))
