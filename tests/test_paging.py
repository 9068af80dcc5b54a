"""Tests for cursor pagination over landed pages and a live source."""

import json
from datetime import timedelta

from pulselake.plans.fetch import fetch_and_load
from pulselake.plans.wearable import ingest_pages
from pulselake.sources.landing import Landing
from pulselake.sources.paging import fetch_collections, live_source
from tests.builders import at, make_df, write_landing_file, make_landed_df, page, values
from tests.scans import count_scanned_rows


def make_response(
    page_id: int,
    fetch_id: int,
    token: str | None,
    ids: list[int],
    status: int = 200,
    **cursor,
) -> dict:
    body = {"records": [{"id": record_id} for record_id in ids], **cursor}
    return page(
        page_id, "cycles", body, fetch_id=fetch_id, page_token=token, http_status=status
    )


def test_pagination_reports_complete_broken_and_loop_outcomes(spark):
    pages = [
        make_response(9, 1, None, [1, 2], next_token="", nextToken="a"),
        make_response(3, 1, "a", [0], status=429),
        make_response(4, 1, "a", [], next_token="b", nextToken="ignored"),
        make_response(5, 1, "a", [0], next_token="c"),
        make_response(1, 1, "b", [3]),
        make_response(2, 1, "c", [0]),
        make_response(10, 2, None, [4], next_token="lost"),
        make_response(11, 3, None, [], next_token="a"),
        make_response(12, 3, "a", [5], next_token="a"),
        make_response(13, 4, None, [0], status=500),
        page(14, "profile", {}),
    ]
    fetched = fetch_collections(lambda _: make_landed_df(spark, "api_pages", pages))
    assert values(fetched.walks) == [
        (1, 3, 3, 1, "complete"),
        (2, 1, 1, 10, "broken"),
        (3, 2, 1, 12, "loop"),
        (4, 0, 0, None, "broken"),
    ]
    in_cursor_order = values(fetched.records, "fetch_id", "page_no", "position", "raw")
    assert [json.loads(raw)["id"] for *_, raw in in_cursor_order] == [1, 2, 3, 4, 5]


def test_live_source_fetches_by_time_slice_and_caps_page_size_at_25(spark):
    since = at("2025-09-01")

    def get_hourly_records_page(account_id, resource, query, token):
        if account_id == 2:
            return 200, '{"next_token": "again"}'
        if account_id == 3:
            return 401, None
        slice_start, slice_end = (
            (bound - since) // timedelta(hours=1)
            for bound in (query.since, query.until)
        )
        page_start = int(token or slice_start)
        page_end = min(page_start + query.page_size, slice_end)
        records = [{"id": hour} for hour in range(page_start, page_end)]
        return 200, json.dumps(
            {
                "records": records,
                "next_token": str(page_end) if page_end < slice_end else None,
            }
        )

    requests = make_df(
        spark,
        "account_id BIGINT, resource STRING",
        [(1, "cycles"), (2, "sleeps"), (3, "sleeps")],
    )
    source = live_source(
        requests, get_hourly_records_page, batch_no=1, slice_length=timedelta(days=3)
    )
    fetched = fetch_collections(source, since, at("2025-09-05"), page_size=100)
    assert values(fetched.walks, "outcome", "pages", "records") == [
        *[("broken", 0, 0)] * 2,
        ("complete", 1, 24),
        ("complete", 3, 72),
        *[("loop", 2, 0)] * 2,
    ]
    assert values(fetched.records, "int(get_json_object(raw, '$.id'))") == list(
        range(96)
    )


def test_fetch_loads_reachable_pages_in_cursor_order_and_reports_failures(
    spark, warehouse
):
    def make_page(
        page_id: int,
        fetch_id: int,
        token: str | None,
        records: list[dict],
        cursor: str | None = None,
    ) -> dict:
        body = {"records": records, "next_token": cursor}
        return page(
            page_id,
            "sleeps",
            body,
            fetch_id=fetch_id,
            page_token=token,
            account_id=fetch_id,
        )

    pages = [
        make_page(
            9,
            1,
            None,
            [{"id": "a", "cycle_id": 1}, {"id": "b", "cycle_id": 1}, {}],
            "next",
        ),
        make_page(1, 1, "next", [{"id": "a", "cycle_id": 2}]),
        make_page(8, 1, "never sent", [{"id": "z"}]),
        make_page(2, 2, None, [{"id": "b", "cycle_id": 3}], "lost"),
        page(3, "body", {}, fetch_id=3, http_status=429),
        page(4, "body", {"height_meter": 1.7}, fetch_id=3),
        page(5, "body", {"height_meter": 1.8}, fetch_id=3),
        page(6, "profile", None, http_status=401),
    ]
    for _ in range(2):
        run = fetch_and_load(
            warehouse, lambda _: make_landed_df(spark, "api_pages", pages)
        )
        assert values(run.accounts) == [
            (1, "body", 1, 0, 1, 1, 1, "success"),
            (1, "profile", 1, 1, 0, 0, 0, "error"),
            (1, "sleeps", 1, 0, 4, 3, 1, "error"),
            (2, "sleeps", 1, 1, 1, 1, 1, "error"),
        ]
    assert values(warehouse.read("wearable_raw.sleeps"), "id", "cycle_id") == [
        ("a", 2),
        ("b", 3),
    ]
    assert values(
        warehouse.read("wearable_raw.user_body_measurement"), "height_meter"
    ) == [1.7]
    assert values(run.failed_fetches, "fetch_id", "cause") == [
        (2, "a cursor got no answer"),
        (6, "http status 401"),
    ]


def test_later_page_takes_precedence_regardless_of_earlier_page_size(spark, warehouse):
    first_body = {
        "records": [{"id": str(n), "cycle_id": 1} for n in range(150)],
        "next_token": "a",
    }
    pages = [
        page(2, "sleeps", first_body),
        page(1, "sleeps", [{"id": "149", "cycle_id": 2}], fetch_id=2, page_token="a"),
    ]
    fetch_and_load(
        warehouse, lambda _: make_landed_df(spark, "api_pages", pages), ["sleeps"]
    )
    assert values(
        warehouse.read("wearable_raw.sleeps").filter("id = '149'"), "cycle_id"
    ) == [2]


def test_request_exception_or_malformed_response_fails_only_its_own_fetch(
    spark, warehouse
):
    def get_page(account_id, resource, query, token):
        if (account_id, token) == (2, "next"):
            raise TimeoutError("no answer in 60 s")
        # These malformed responses are synthetic.
        malformed_responses = {
            3: None,
            4: ("OK", "{}"),
            5: (200, {"records": []}),
            6: (200, b"\xff"),
        }
        body = {
            "records": [{"id": f"{account_id} {token}"}],
            "next_token": None if token else "next",
        }
        return malformed_responses.get(account_id, (200, json.dumps(body)))

    requests = spark.range(1, 7).selectExpr("id AS account_id", "'sleeps' AS resource")
    run = fetch_and_load(
        warehouse, live_source(requests, get_page, batch_no=1), ["sleeps"]
    )
    assert values(warehouse.read("wearable_raw.sleeps"), "id") == [
        "1 next",
        "1 none",
        "2 none",
    ]
    causes = dict(values(run.failed_fetches, "account_id", "cause"))
    assert causes[2] == "request failed: TimeoutError: no answer in 60 s"
    assert list(causes) == [2, 3, 4, 5, 6] and all(
        cause.startswith("request failed") for cause in causes.values()
    )


def test_refresh_with_incomplete_pagination_deletes_nothing(spark, warehouse):
    def make_page(
        account_id: int, batch_no: int, ids: str, cursor: str | None = None
    ) -> dict:
        body = {
            "records": [{"id": id, "start": "2025-09-11T23:00:00Z"} for id in ids],
            "next_token": cursor,
        }
        return page(
            10 * batch_no + account_id, "sleeps", body, batch_no, account_id=account_id
        )

    ingest_pages(
        warehouse,
        make_landed_df(
            spark, "api_pages", [make_page(1, 1, "ab"), make_page(2, 1, "cd")]
        ),
        ["sleeps"],
    )
    responses_df = make_landed_df(
        spark, "api_pages", [make_page(1, 2, "a"), make_page(2, 2, "c", "lost")]
    )
    ingest_pages(
        warehouse,
        lambda _: responses_df,
        ["sleeps"],
        daily_refresh=True,
        run_time=at("2025-09-12"),
    )
    assert values(warehouse.read("wearable_raw.sleeps"), "id") == ["a", "c", "d"]


def test_daily_fetch_replaces_previous_day_only_for_fully_fetched_accounts(
    spark, warehouse
):
    def get_page(account_id, resource, query, token):
        days = (
            {"kept": 11}
            if query.daily_refresh
            else {"older": 10, "kept": 11, "deleted": 11}
        )
        records = [
            {"id": f"{account_id} {name}", "start": f"2025-09-{day}T23:00:00Z"}
            for name, day in days.items()
        ]
        if token or (
            query.daily_refresh and (query.since.day, query.until.day) != (11, 12)
        ):
            raise ConnectionError("reset by peer")
        return 200, json.dumps(
            {
                "records": records,
                "next_token": "a" * (query.daily_refresh and account_id == 2),
            }
        )

    requests = spark.range(1, 3).selectExpr("id AS account_id", "'sleeps' AS resource")
    fetch_and_load(warehouse, live_source(requests, get_page, 1), ["sleeps"])
    source = live_source(requests, get_page, 2, slice_length=timedelta(hours=6))
    run = fetch_and_load(
        warehouse,
        source,
        ["sleeps"],
        at("2020-01-01"),
        daily_refresh=True,
        run_time=at("2025-09-12"),
    )
    stored_ids = values(warehouse.read("wearable_raw.sleeps"), "id")
    assert stored_ids == ["1 kept", "1 older", "2 deleted", "2 kept", "2 older"]
    assert values(run.deleted) == [(1, "sleeps", 2)]
    assert values(run.failed_fetches, "account_id", "cause") == [
        (2, "request failed: ConnectionError: reset by peer")
    ]


def test_fetch_scans_pages_twice_and_reports_do_not_rescan(spark, warehouse, tmp_path):
    pages = [
        page(
            n,
            "sleeps",
            [{"id": str(n)}],
            account_id=n % 2,
            http_status=200 if n else 503,
        )
        for n in range(10)
    ]
    write_landing_file(tmp_path, "api_pages", "api_pages", pages)

    def fetch_and_report() -> None:
        run = fetch_and_load(
            warehouse,
            lambda _: Landing(spark, str(tmp_path)).table("api_pages"),
            ["sleeps"],
        )
        assert sorted(
            run.accounts.select("records_fetched", "rows_stored").collect()
        ) == [(4, 4), (5, 5)]
        assert [failure.cause for failure in run.failed_fetches.collect()] == [
            "http status 503"
        ]

    assert count_scanned_rows(fetch_and_report, "api_pages.parquet") == 2 * len(pages)


def test_fetch_reports_on_duplicate_null_account_and_empty_pages(spark, warehouse):
    pages = [
        *[page(1, "sleeps", [{"id": "a"}, {"id": None}], account_id=None)] * 2,
        page(2, "sleeps", ""),
        page(3, "sleeps", None, account_id=2),
        page(4, "sleeps", [{"id": "b"}], account_id=3, fetch_id=None),
    ]
    assert fetch_and_load(
        warehouse, lambda _: make_landed_df(spark, "api_pages", []), ["sleeps"]
    ).accounts.isEmpty()
    run = fetch_and_load(
        warehouse, lambda _: make_landed_df(spark, "api_pages", pages), ["sleeps"]
    )
    assert values(run.accounts) == [
        (None, "sleeps", 1, 0, 4, 2, 1, "error"),
        (1, "sleeps", 1, 0, 0, 0, 0, "success"),
        (2, "sleeps", 1, 1, 0, 0, 0, "error"),
    ]
    assert values(run.failed_fetches, "fetch_id", "cause") == [(3, "missing body")]
    assert values(warehouse.read("wearable_raw.sleeps"), "id") == ["a"]
