import random
from collections import Counter

import pytest

from coursepulse.functions.times import DAY
from coursepulse.streaming import spans, tables
from coursepulse.streaming.rolling import RollingScores
from tests.comparing import collect_sorted_rows

SCHEMA = "metric string, item int, member string, second int, points int"


def compute_expected_scores(events):
    cutoff = max(second for *_, second, _ in events) - DAY
    scores = Counter()
    for metric, item, _, second, points in set(events):
        if second > cutoff:
            scores[metric, item] += points
    return sorted((*key, score) for key, score in scores.items())


@pytest.mark.parametrize("max_spans", [2, spans.MAX_SPANS])
def test_scores_match_full_recompute_after_every_batch(
    spark, folder, monkeypatch, max_spans
):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", 2)
    monkeypatch.setattr(spans, "MAX_SPANS", max_spans)
    rng, all_rows = random.Random(4), []
    # Event time stalls, advances by exactly one day, moves back, then jumps far enough to expire all prior rows.
    for batch_id, (day, batch_size) in enumerate(
        [(0, 40), (0, 40), (0, 0), (1, 40), (0, 40), (9, 2)]
    ):
        seconds = [day * DAY + offset for offset in (-DAY, -1, 0, 1, DAY // 2)]
        rows = [
            (
                rng.choice("ab"),
                rng.randrange(3),
                str(points),
                rng.choice(seconds),
                points,
            )
            for points in rng.choices([-2, 0, 2, 7], k=batch_size)
        ]
        all_rows += rows
        for _ in range(2 if batch_id == 3 else 1):
            scores = RollingScores(folder)
            scores.update(spark.createDataFrame(rows, SCHEMA), batch_id)
        assert collect_sorted_rows(
            scores.read().drop("last_second")
        ) == compute_expected_scores(all_rows)


def test_late_row_adds_separate_span_without_covering_gap(spark, monkeypatch):
    df = spark.createDataFrame([(-DAY,), (0,), (5,), (700,), (DAY,)], "second bigint")
    assert spans.spans_of(df) == [(-DAY, -DAY), (0, 5), (700, 700), (DAY, DAY)]
    monkeypatch.setattr(spans, "MAX_SPANS", 3)
    assert spans.spans_of(df) == [(-DAY, -DAY), (0, 700), (DAY, DAY)]
