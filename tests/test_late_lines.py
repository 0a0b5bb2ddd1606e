import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans.logs import LATE_SCORE_LINES_SQL
from tessera.streaming import late_lines as L
from tests.oracle import assert_same


@pytest.mark.parametrize("order", ["given", "shuffled"])
def test_equals_the_batch_job_whatever_the_order(spark, sf001, tmp_path, order):
    """Lines arrive in five files, cut anywhere, and the stream stops after each of them."""
    lines = pq.read_table(f"{sf001}/score_lines.parquet")
    if order == "shuffled":
        lines = lines.take(pa.array(np.random.default_rng(2).permutation(lines.num_rows)))
    folder, out = tmp_path / "score_lines.parquet", str(tmp_path / "out")
    folder.mkdir()
    size = -(-lines.num_rows // 5)
    for k in range(5):
        part = folder / f"part-{k}.parquet"
        # The last file repeats lines of the first.
        pq.write_table(pa.concat_tables([lines.slice(k * size, size), lines.slice(0, 50 * (k == 4))]), part)
        os.utime(part, (1_700_000_000 + k * 60,) * 2)
        result = L.stream_late_lines(spark, str(tmp_path), out)
    assert_same(result, sf001, LATE_SCORE_LINES_SQL)


def test_state_holds_only_lines_that_wait():
    state = (0, L.NO_TIME, [], [], [])
    state, *_ = L.read_on(state, np.array([0, 1, 4]), np.array([100, 500, 90]), 30)
    assert state == (2, 500, [4], [90], [410])
    state, line, at, lag = L.read_on(state, np.array([2]), np.array([700]), 30)
    assert (line.tolist(), at.tolist(), lag.tolist()) == ([4], [90], [610]) and state[0] == 3
    state, line, *_ = L.read_on(state, np.array([3, 4, 0]), np.array([L.NO_TIME, 90, 100]), 30)
    assert state == (5, 700, [], [], []) and len(line) == 0
