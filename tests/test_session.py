"""Intermediate tables: what stays on storage and what goes."""

from __future__ import annotations

from pathlib import Path

from fleetday.session import checkpoint_root, settled, stored


def _tables(spark, label):
    root = Path(checkpoint_root(spark).removeprefix("file:")) / "fleetday"
    return list(root.glob(f"{label}-*"))


def test_settled_keeps_the_result_and_removes_what_led_to_it(spark):
    before = stored(spark.range(3), "settled-before")

    def inner():
        return stored(spark.range(5), "settled-part").filter("id > 1")

    def outer():
        return settled(inner, "settled-inner").union(before)

    found = settled(outer, "settled-result")
    assert sorted(r.id for r in found.collect()) == [0, 1, 2, 2, 3, 4]
    assert before.count() == 3
    assert len(_tables(spark, "settled-result")) == len(_tables(spark, "settled-before")) == 1
    assert not _tables(spark, "settled-part") and not _tables(spark, "settled-inner")
