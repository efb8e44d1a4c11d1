"""Shared lines of documents that have no key or share one."""

from __future__ import annotations

from framevault.llm.line_dedup import drop_shared_lines


def test_each_row_loses_its_own_lines(spark):
    rows = [
        (1, "a line of many documents\nonly the first has this"),
        (None, "a line of many documents\nunnamed and unique one"),
        (None, "unnamed and unique two\nunnamed and unique three\na line of two unnamed"),
        (None, "unnamed and unique four\na line of two unnamed"),
        (7, "a line of many documents\nseven and unique one"),
        (7, "seven and unique two\na line of many documents"),
    ]
    docs = spark.createDataFrame([(*x, i) for i, x in enumerate(rows)], "doc_id long, text string, nth int")
    kept = [x.text for x in drop_shared_lines(docs, carry=["nth"]).orderBy("nth").collect()]
    assert [kept[i] for i in (0, 1, 4, 5)] == [rows[0][1], "unnamed and unique one", "seven and unique one", "seven and unique two"]
    assert all(x in "\n".join(kept[2:4]) for x in ("unique two", "unique three", "unique four"))
    assert "\n".join(kept).count("a line of two unnamed") == 1
