"""The flight board equals a replay of all responses in the order they were fetched, however they landed."""

import datetime as dt
import os
import random

from delaycast.plans import jobs
from delaycast.schemas import FEED_SCHEMA
from delaycast.streaming.board import read_board, stream_board, update_board

START = dt.datetime(2026, 3, 4)


def _responses():
    """Made-up responses on a few flights, with repeats, errors and elements that name no flight."""
    rng = random.Random(4)
    for number in range(24):
        flights = [{
            "flight_date": rng.choice(["2026-03-04", "2026-03-05", None]), "flight_status": rng.choice(["active", "landed", None]),
            "departure": {"iata": "HBF", "delay": rng.choice([None, 5.0, 40.0])}, "arrival": {"iata": "plx ", "delay": rng.choice([None, 12.0])},
            "airline": {"iata": "NV"}, "flight": {"number": str(rng.randrange(3))},
        } for _ in range(rng.randrange(5))]
        data = None if number == 7 else [*flights, *flights[:1], None]
        yield {"response_id": number, "fetched_at": START + dt.timedelta(minutes=number // 2), "landed_at": START, "data": data}


def _replayed(responses):
    board = {}
    for response in sorted(responses, key=lambda r: (r["fetched_at"], r["response_id"])):
        for f in response["data"] or []:
            if f and f["flight_date"]:
                key = ("NV", int(f["flight"]["number"]), "HBF", "PLX", dt.date.fromisoformat(f["flight_date"]))
                first, n = board[key][3::2] if key in board else (response["fetched_at"], 0)
                board[key] = (f["flight_status"], f["departure"]["delay"], f["arrival"]["delay"], first, response["fetched_at"], n + 1)
    return board


def _held(board):
    rows = [tuple(r) for r in board.collect()]
    assert len({r[:5] for r in rows}) == len(rows)
    return {r[:5]: r[5:] for r in rows}


def test_board_ignores_order_and_restarts(spark, tmp_path):
    jobs.use_utc(spark)
    responses = list(_responses())
    landing = random.Random(5).sample(responses, len(responses))
    board, checkpoint = f"{tmp_path}/board", f"{tmp_path}/checkpoint"
    for part, (begin, end, files) in enumerate([(0, 6, 1), (6, 24, 2)]):
        for i in range(begin, end, 3):
            spark.createDataFrame(landing[i:i + 3], FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landed/part{i:02d}")
        found = stream_board(spark, f"{tmp_path}/landed/*", board, checkpoint, files)
        assert _held(found) == _replayed(landing[:end]), part
    again = stream_board(spark, f"{tmp_path}/landed/*", board, checkpoint)
    assert _held(again) == _replayed(responses)


def test_retried_batch_counts_once(spark, tmp_path):
    jobs.use_utc(spark)
    responses = list(_responses())
    batches = [spark.createDataFrame(rows, FEED_SCHEMA) for rows in (responses[12:], responses[:12])]
    for number in (0, 0, 1, 1):
        update_board(batches[number], f"{tmp_path}/board", number)
    assert _held(read_board(spark, f"{tmp_path}/board")) == _replayed(responses)


def test_board_without_flights(spark, tmp_path):
    update_board(spark.createDataFrame([], FEED_SCHEMA), f"{tmp_path}/board", 0)
    assert read_board(spark, f"{tmp_path}/board").count() == 0


def test_given_feed_is_counted_whole(spark, tables, tmp_path):
    folder = os.path.join(tables, "sf0.001")
    feed = jobs.feed(spark, folder)
    board = stream_board(spark, os.path.join(folder, "feed_responses.parquet"), f"{tmp_path}/board", f"{tmp_path}/checkpoint")
    dated = feed.selectExpr("explode(data) f").where("f is not null and (f.flight_date is not null or f.departure.scheduled is not null)")
    assert 0 < board.count() <= board.agg({"n_seen": "sum"}).first()[0] <= dated.count()
