"""Written-text profile per review score, checked on hand-built rows."""

from datetime import datetime

import pytest

from mercatus.operators.delivery import review_text_profile

from test_seller_scorecard import REVIEW_COLS


def test_blank_texts_count_as_absent(spark):
    when = datetime(2020, 3, 12)
    # Review texts are made up for this test.
    rows = [
        ("r1", "a", 1, "Ruim", "  chegou quebrado \r\n", when, when),
        ("r2", "b", 1, "   ", "\r\n", when, when),
        ("r3", "c", 1, None, "atraso 😞", when, when),
        ("r4", "d", 5, None, None, when, None),
    ]
    got = {r["review_score"]: r for r in review_text_profile(
        spark.createDataFrame(rows, REVIEW_COLS)).collect()}
    one, five = got[1], got[5]
    assert one["reviews"] == 3
    assert one["title_share"] == pytest.approx(1 / 3)
    assert one["message_share"] == pytest.approx(2 / 3)
    assert one["mean_message_chars"] == pytest.approx(
        (len("chegou quebrado") + len("atraso 😞")) / 2)
    assert (five["reviews"], five["title_share"], five["message_share"]) \
        == (1, 0.0, 0.0)
    assert five["mean_message_chars"] is None
