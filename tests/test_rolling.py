"""Files that close by size, age or idle time."""

import time

from hourglass.streaming.rolling import Limits, OpenFile, roll, run_rolling


def test_a_given_clock_closes_files_by_each_limit():
    limits = Limits(max_bytes=30, max_age_ms=100, max_idle_ms=40)
    lines = [("a" * 9, 0), ("b" * 9, 30), ("c" * 9, 35), ("d", 50), ("e", 90), ("f", 120), ("g", 130), ("h", 149), ("i", 150), ("j", 189), ("k", 300)]
    steps = list(roll("day", None, lines, limits))
    closed = [(c[1], c[4], c[5], c[6]) for c, _ in steps if c]
    assert closed == [
        ("\n".join(["a" * 9, "b" * 9, "c" * 9]), 0, 35, "size"),
        ("d", 50, 90, "idle"),
        ("e\nf\ng\nh\ni\nj", 90, 190, "age"),
    ]
    assert steps[-1][1] == OpenFile(300, 300, 2, 1, ["k"])


def test_open_files_span_batches_and_restarts(spark, tmp_path):
    source, out = str(tmp_path / "in"), tmp_path / "out"
    limits = Limits(max_bytes=60, max_age_ms=3_600_000, max_idle_ms=15_000)

    def land(*values):
        spark.createDataFrame([("2025-03-03", v) for v in values], "dt string, value string").coalesce(1).write.mode("append").parquet(source)

    def start():
        lines = spark.readStream.schema("dt string, value string").parquet(source)
        return run_rolling(lines, str(out), str(tmp_path / "checkpoint"), limits, every="0 seconds")

    def wait(done):
        until = time.monotonic() + 40
        while not done() and time.monotonic() < until:
            time.sleep(0.2)

    def has_read(query):
        return lambda: any(p.numInputRows for p in query.recentProgress)

    def texts():
        return sorted(path.read_text() for path in out.glob("dt=2025-03-03/batch=*/*.txt"))

    land("first" * 4)
    query = start()
    wait(has_read(query))
    query.stop()
    assert texts() == []
    # The second line fills the file that the stopped query left open; the third waits until its file is idle.
    land("second" * 7)
    query = start()
    try:
        wait(has_read(query))
        land("third")
        wait(lambda: len(texts()) > 1)
    finally:
        query.stop()
    assert texts() == ["first" * 4 + "\n" + "second" * 7 + "\n", "third\n"]
