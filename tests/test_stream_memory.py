"""Test that memory use in streaming Python workers is bounded. All quotes are synthetic."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from afterbell.streaming import history, market
from afterbell.streaming.runner import start_job
from tests.helpers import make_quote
from tests.test_streaming import MON, TUE, LandingDirectory


def test_stream_limits_arrow_batch_size_without_changing_session_config(
    spark, warehouse, tmp_path
):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"length": [len(batch)]})

    feed = LandingDirectory(spark, tmp_path, "quote_feed")
    output_rows = []
    feed.add([make_quote(1, f"T{i}", MON, 1, 2) for i in range(1200)])
    stream = feed.stream().mapInArrow(get_batch_sizes, "length long")
    start_job(
        warehouse,
        market.ALERTS,
        stream,
        lambda batch, _: output_rows.extend(batch.collect()),
        None,
    ).awaitTermination()
    assert [row.length for row in output_rows] == [500, 500, 200]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", None) is None


def test_packing_uses_bounded_chunks_and_keeps_latest_quotes():
    def make_batch(run_id):
        key_columns = {
            "ticker": ["B", "A"] * 500,
            "period": [0] * 1000,
            "day": np.arange(1000) // 2 % 3,
        }
        value_columns = {
            name: [run_id] * 1000
            for name in ("fetched", "run_id", "open_price", "close_price")
        }
        return pa.record_batch(key_columns | value_columns)

    run_ids = iter(range(200, 0, -1))
    packed = next(history._pack_quotes_by_period(map(make_batch, run_ids))).to_pylist()
    assert len(list(run_ids)) == 150
    latest_bars = [(day, 200, 200, 200.0, 200.0) for day in range(3)]
    assert {
        row["ticker"]: np.frombuffer(row["bars"], history._BAR_DTYPE).tolist()
        for row in packed
    } == {
        "A": latest_bars,
        "B": latest_bars,
    }


@pytest.mark.parametrize("fetched", [1, 9])
def test_unchanged_period_emits_filler_row_to_flush_state(fetched):
    stored_bars, incoming_bars = (
        np.array([(3, fetched_at, 1, 10, 20)], history._BAR_DTYPE).tobytes()
        for fetched_at in (5, fetched)
    )
    state = SimpleNamespace(exists=True, get=(stored_bars,), update=lambda value: None)
    (result,) = history._update_period_state(
        history._diff_period_bars,
        ("A", 0),
        iter([pd.DataFrame({"bars": [incoming_bars]})]),
        state,
    )
    assert result["is_filler"].tolist() == [True]


def test_duplicate_download_emits_no_revisions(spark, warehouse, tmp_path):
    feed = LandingDirectory(spark, tmp_path, "quote_feed")
    revision_counts = []
    for run_id in (5, 9, 1):
        feed.add(
            [make_quote(run_id, "A", trade_date, 10, 20) for trade_date in (MON, TUE)]
        )
    stream = history.track_bar_revisions(feed.stream())
    start_job(
        warehouse,
        market.ALERTS,
        stream,
        lambda batch, _: revision_counts.append(batch.count()),
        None,
    ).awaitTermination()
    assert revision_counts == [2, 0, 0]
