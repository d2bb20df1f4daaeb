"""Paging through the survey API, with plain functions in its place. All responses are made up."""

import datetime as dt
import io
import json

import pytest

from formlake.sources import survey_api
from formlake.sources.landed import scan_responses

SIZES = {("f1", True): 7, ("f1", False): 3, ("f 2", True): 6, ("f 2", False): 0}


def answer(form, completed, page_size, since, before):
    """Serves responses r0, r1, ... of SIZES, three a page at most."""
    ids = [f"r{k}" for k in range(SIZES[form, completed])]
    behind = ids[ids.index(before) + 1:] if before else ids
    items = [json.dumps({"response_id": f"{i}", "landed_at": f"{since}"}) for i in behind[:min(3, page_size)]]
    return {"total_items": len(behind), "items": items}


@pytest.mark.parametrize("page_size, pages", [(2, 9), (1000, 6)])
def test_pages_chain_by_the_last_response(spark, page_size, pages):
    df = survey_api.response_pages(spark, answer, ["f1", "f 2", "f1"], page_size=page_size,
                                   since_submitted=dt.datetime(2024, 5, 1))
    assert df.rdd.getNumPartitions() == 4
    rows = df.collect()
    assert len(rows) == len({r.fetch_id for r in rows}) == pages
    for (form, completed), size in SIZES.items():
        own = sorted((r for r in rows if (r.form, r.completed) == (form, completed)), key=lambda r: r.page_no)
        assert [r.page_no for r in own] == list(range(1, len(own) + 1))
        assert [json.loads(i)["response_id"] for r in own for i in r["items"]] == [f"r{k}" for k in range(size)]
        assert {r.since for r in own} <= {dt.datetime(2024, 5, 1) if completed else None}


def test_a_failed_list_lands_nothing(spark, tmp_path):
    def broken(form, completed, page_size, since, before):
        if form == "f 2" and before == "r2":
            return {"code": "RATE_LIMITED", "description": "later"}
        return answer(form, completed, page_size, since, before)

    folder = str(tmp_path / "pages")
    survey_api.land_responses(spark, answer, ["f1"], folder)
    with pytest.raises(Exception, match="RATE_LIMITED"):
        survey_api.land_responses(spark, broken, ["f1", "f 2"], folder)
    assert scan_responses(spark.read.parquet(folder)).where("valid").count() == 10


def test_a_repeated_page_is_an_error():
    stuck = lambda **request: {"items": ['{"response_id": "r1"}']}
    with pytest.raises(survey_api.PageError, match="repeats"):
        list(survey_api.pages_of(stuck, survey_api.ResponseList("f1", True, None)))


def test_no_forms_give_no_pages(spark):
    assert survey_api.response_pages(spark, answer, []).count() == 0


def test_live_requests_carry_form_cursor_and_token():
    seen = []

    def open_url(request, timeout):
        seen.append(request)
        return io.BytesIO('{"total_items": 1, "items": [{"response_id": "é", "n": 1.5}]}'.encode())

    fetch = survey_api.http_fetcher("https://api.example", "made-up-token", open_url)
    page = fetch(form="a/b", completed=False, page_size=5, since=dt.datetime(2024, 5, 1), before="r 1")
    assert page["items"] == ['{"response_id": "é", "n": 1.5}']
    assert seen[0].full_url == ("https://api.example/forms/a%2Fb/responses?page_size=5&completed=false"
                                "&since=2024-05-01T00%3A00%3A00&before=r+1")
    assert seen[0].get_header("Authorization") == "Bearer made-up-token"


def test_each_page_is_handed_over_before_the_next_is_requested():
    requests = []

    def fetch(before, **_):
        requests.append(before)
        n = len(requests)
        return {"items": [json.dumps({"response_id": str(n)})] if n < 4 else []}

    source = type("Source", (survey_api._PageSource,), {
        "lists": [], "fetch": staticmethod(fetch), "page_size": 1, "run": "made up"})
    batches = survey_api._PageReader(source).read(survey_api.ResponseList("form", True, None))
    assert [(b.num_rows, b["page_no"][0].as_py(), len(requests)) for b in batches] == [(1, k, k) for k in (1, 2, 3)]
