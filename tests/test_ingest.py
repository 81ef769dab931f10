"""Tests for landing and loading responses. All bodies, valid or invalid, are synthetic."""

import json
from pathlib import Path

import pytest

from ratelake.plans import ingest, scheduled
from ratelake.plans.lake import Lake
from ratelake.plans.screening import get_response_quarantine_table, screen_responses
from ratelake.schemas import COIN_LIST, RATES
from ratelake.sources.dataset import read_responses
from ratelake.sources.landing import read_document_files
from tests.builders import (
    GOLDEN,
    coins_body,
    list_data_files,
    jan,
    rates_body,
    make_refined_df,
    response,
    make_responses_df,
)
from tests.support import assert_rows_equal, assert_tables_equal, stop_at

ERROR_BODY = '{"success": false, "error": {"code": 104}}'


def raw_rates(lake):
    return lake.raw_rates.read().select("dt_partition", "name", "rates.rate")


def test_bodies_land_unchanged_and_rejected_rows_include_reason(spark, lake):
    indented_body = json.dumps(json.loads(rates_body(jan(9), BTC=1)), indent=4)
    rows = [
        response(1, jan(9), indented_body),
        response(2, jan(10), ERROR_BODY),
        response(3, jan(9), "<"),
    ]
    assert ingest.ingest_rates(lake, make_responses_df(spark, rows)) == [jan(9)]
    landing = lake.landing(RATES)
    assert_rows_equal(
        landing.accepted.read().select("request_date", "body"),
        [(jan(9), indented_body)],
    )
    assert_rows_equal(
        landing.rejected.read().select("request_date", "reason", "body"),
        [(jan(10), "api_error", ERROR_BODY), (jan(9), "malformed", "<")],
    )
    assert_rows_equal(
        ingest.find_rejected_requests(lake, RATES, [jan(9), jan(10)]), [(jan(10), 0)]
    )


def test_ingest_is_idempotent(spark, lake):
    rows = [
        response(1, jan(9), rates_body(jan(9), BTC=1)),
        response(2, jan(9), ERROR_BODY),
    ]
    ingest.ingest_rates(lake, make_responses_df(spark, rows))
    landed_files = list_data_files(lake.path("landing"))
    assert ingest.ingest_rates(lake, make_responses_df(spark, rows)) == [jan(9)]
    assert list_data_files(lake.path("landing")) == landed_files
    assert_rows_equal(raw_rates(lake), [(jan(9), "BTC", 1.0)])


def test_valid_document_is_replaced_only_by_newer_valid_document(spark, lake):
    def ingest_response(response_id, body):
        ingest.ingest_rates(
            lake, make_responses_df(spark, [response(response_id, jan(9), body)])
        )
        return raw_rates(lake)

    ingest_response(2, rates_body(jan(9), BTC=1, ETH=1))
    assert_rows_equal(
        ingest_response(3, ERROR_BODY), [(jan(9), "BTC", 1.0), (jan(9), "ETH", 1.0)]
    )
    assert_rows_equal(
        ingest_response(4, rates_body(jan(9), BTC=2)), [(jan(9), "BTC", 2.0)]
    )
    assert_rows_equal(
        ingest_response(1, rates_body(jan(9), BTC=3)), [(jan(9), "BTC", 2.0)]
    )


def test_document_with_mismatched_date_preserves_other_batches(spark, lake):
    rows = [
        response(1, jan(9), rates_body(jan(9), BTC=1), batch=1),
        response(2, jan(9), rates_body(jan(9), ETH=1), batch=2),
        response(3, jan(10), rates_body(jan(9), ETH=2), batch=2),
    ]
    for day in (jan(9), jan(10)):
        assert ingest.ingest_rates(lake, make_responses_df(spark, rows), day, day) == [
            jan(9)
        ]
    assert_rows_equal(raw_rates(lake), [(jan(9), "BTC", 1.0), (jan(9), "ETH", 2.0)])


def test_daily_load_prunes_unrelated_landing_partitions(spark, lake):
    rows = [
        response(1, jan(5), rates_body(jan(5), BTC=1)),
        response(2, jan(8), rates_body(jan(9), BTC=2), batch=1),
        response(3, jan(9), rates_body(jan(9), ETH=3), batch=2),
    ]
    ingest.ingest_rates(lake, make_responses_df(spark, rows), end=jan(8))
    landing = lake.landing(RATES)
    (old_file,) = list_data_files(f"{landing.accepted.path}/request_date={jan(5)}")
    original_bytes = old_file.read_bytes()
    old_file.write_bytes(b"damaged on purpose, so that opening it would fail")
    ingest.ingest_rates(lake, make_responses_df(spark, rows), start=jan(9))
    assert_rows_equal(
        raw_rates(lake),
        [(jan(5), "BTC", 1.0), (jan(9), "BTC", 2.0), (jan(9), "ETH", 3.0)],
    )

    old_file.write_bytes(original_bytes)
    Path(landing.path, "_days.json").unlink()
    assert_rows_equal(
        landing.about_same_days([jan(9)]).select("response_id"), [(2,), (3,)]
    )


def test_out_of_order_incremental_loads_match_full_load(spark, lake, awkward_dataset):
    responses_df = read_responses(spark, awkward_dataset, RATES)
    ingest.ingest_rates(lake, responses_df)
    incremental_lake = Lake.scratch(spark)
    for start, end in ((jan(15), jan(15)), (jan(16), None), (None, jan(14))):
        ingest.ingest_rates(incremental_lake, responses_df, start, end)
    assert_tables_equal(incremental_lake.raw_rates.read(), lake.raw_rates.read())


def test_overwrites_only_snapshot_partitions_present_in_input(spark, lake):
    initial_rows = [
        response(1, jan(9), coins_body(A="a", B="b")),
        response(2, jan(10), coins_body(A="a")),
    ]
    ingest.ingest_coins(lake, make_responses_df(spark, initial_rows))
    untouched_files = list_data_files(f"{lake.raw_coins.path}/dt_partition={jan(10)}")
    updates_df = make_responses_df(spark, [response(3, jan(9), coins_body(A="new"))])
    assert ingest.ingest_coins(lake, updates_df) == [jan(9)]
    coins_df = lake.raw_coins.read().select("dt_partition", "name", "crypto_info.name")
    assert_rows_equal(coins_df, [(jan(9), "A", "new"), (jan(10), "A", "a")])
    assert untouched_files < list_data_files(lake.raw_coins.path)


def test_ingests_archived_json_files(spark, lake, tmp_path):
    for day in (jan(9), jan(10)):
        indented_body = json.dumps(json.loads(rates_body(day, BTC=day.day)), indent=4)
        (tmp_path / f"{day}_result.json").write_text(indented_body)
    (tmp_path / "notes.json").write_text("{}")
    ingest.ingest_rates(lake, read_document_files(spark, str(tmp_path)))
    assert_rows_equal(raw_rates(lake), [(jan(9), "BTC", 9.0), (jan(10), "BTC", 10.0)])


def test_screening_quarantines_invalid_responses(spark, lake):
    rows = [response(1, jan(9), coins_body(A="a")), response(2, jan(9), ERROR_BODY)]
    screen_responses(lake, make_responses_df(spark, rows), COIN_LIST)
    quarantined_df = get_response_quarantine_table(lake, COIN_LIST).read()
    assert_rows_equal(
        quarantined_df.select("response_id", "status", "body"),
        [(2, "api_error", ERROR_BODY)],
    )


@pytest.mark.parametrize(
    ("stage", "call", "left_to_do"),
    [
        ("load_raw", 1, ["load_raw", "land", "load_raw", "refine_days"]),
        ("refine_days", 1, ["refine_days"]),
    ],
)
def test_interrupted_run_resumes_from_unfinished_stage(
    spark, lake, monkeypatch, stage, call, left_to_do
):
    lake.refined_rates.replace(make_refined_df(spark, GOLDEN))
    rates_df = make_responses_df(
        spark, [response(1, jan(12), rates_body(jan(11), BTC=7))]
    )
    coins_df = make_responses_df(
        spark, [response(1, jan(12), coins_body(BTC="Bitcoin"))]
    )
    with stop_at(monkeypatch, scheduled, stage, call):
        scheduled.run_lake(lake, rates_df, coins_df, jan(12), jan(12))

    executed_stages = []
    for name in ("land", "load_raw", "refine_days"):
        stage_fn = getattr(scheduled, name)
        monkeypatch.setattr(
            scheduled,
            name,
            lambda *args, n=name, fn=stage_fn: executed_stages.append(n) or fn(*args),
        )
    assert scheduled.run_lake(lake, rates_df, coins_df, jan(12), jan(12)) == [jan(11)]
    assert executed_stages == left_to_do
    assert_rows_equal(
        lake.refined_rates.read([jan(11)]).select("exchange_rate"), [(7.0,)]
    )
    assert (lake.refined_rates.read().count(), lake.raw_coins.read().count()) == (5, 1)


def test_rerun_after_completion_applies_corrections(spark, lake):
    for run_number in (1, 2):
        rates_df = make_responses_df(
            spark, [response(run_number, jan(9), rates_body(jan(9), BTC=run_number))]
        )
        scheduled.run_lake(lake, rates_df, make_responses_df(spark, []), jan(9), jan(9))
    assert_rows_equal(lake.refined_rates.read().select("exchange_rate"), [(2.0,)])
