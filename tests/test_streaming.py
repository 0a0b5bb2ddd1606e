import os

import pytest
from tessera.operators import validate
from tessera.plans.logs import LATE_SCORE_LINES_SQL
from tessera.streaming.late_lines import stream_late_lines
from tests.oracle import assert_same


def _in_files(source: str, folder, start: int, end: int) -> None:
    """Slices ``start`` to ``end`` of twelve of the log lines, each in a file of its own."""
    import pyarrow.parquet as pq

    lines = pq.read_table(f"{source}/score_lines.parquet")
    folder.mkdir(exist_ok=True)
    size = -(-lines.num_rows // 12)
    for k in range(start, end):
        pq.write_table(lines.slice(k * size, size), folder / f"part-{k:02d}.parquet")


@pytest.mark.parametrize("job, sql", [(stream_late_lines, LATE_SCORE_LINES_SQL)])
def test_waiting_files_share_a_batch(spark, sf001, tmp_path, job, sql):
    """Six files that wait together are one batch; six more that arrive between two runs are the next."""
    out = tmp_path / "out"
    for batches, (start, end) in enumerate([(6, 12), (0, 6)], 1):
        _in_files(sf001, tmp_path / "score_lines.parquet", start, end)
        result = job(spark, str(tmp_path), output=str(out))
        assert len([f for f in os.listdir(out / "checkpoint" / "commits") if f.isdigit()]) == batches
    assert_same(result, sf001, sql)
