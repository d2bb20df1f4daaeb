"""Response pages read from the survey API itself.

A Spark data source asks for every form's submitted and unsubmitted responses.
Each (form, completed) pair is a partition of its own, because the API hands out
a list page by page and the next request needs the last response received.  A
failed task thus repeats its own list only, and what it had read is discarded.

The function that makes a request is passed in: ``http_fetcher`` asks the live
API, any function with the same arguments can stand in for it.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from formlake import schemas

PAGE_SIZE = 1000

# fetch(form=, completed=, page_size=, since=, before=) -> {"items": [JSON text, ...], "total_items": n}
Fetch = Callable[..., dict]


class PageError(RuntimeError):
    """The API answered a request with something other than a page."""


@dataclass
class ResponseList(InputPartition):
    """The responses of one form, submitted or not, from ``since`` on."""

    form: str
    completed: bool
    since: dt.datetime | None


def pages_of(fetch: Fetch, responses: ResponseList, page_size: int = PAGE_SIZE) -> Iterator[dict]:
    """Replies until nothing is left, each asked for by the last response before it.

    A short page does not end the list, since a server may cap the page size.
    """
    before = None
    while True:
        reply = fetch(form=responses.form, completed=responses.completed, page_size=page_size,
                      since=responses.since, before=before)
        items = reply.get("items") if isinstance(reply, dict) else None
        if not isinstance(items, list):
            raise PageError(f"no page of form {responses.form!r} (completed={responses.completed}) "
                            f"behind {before!r}: {str(reply)[:300]}")
        if not items:
            return
        last = json.loads(items[-1])["response_id"]
        if last == before:
            raise PageError(f"form {responses.form!r} repeats its page behind {before!r}")
        yield reply
        before = last


class _PageReader(DataSourceReader):
    def __init__(self, source: type[_PageSource]):
        self.lists, self.fetch = source.lists, source.fetch
        self.page_size, self.run = source.page_size, source.run

    def partitions(self) -> list[ResponseList]:
        return self.lists

    def read(self, partition: ResponseList) -> Iterator[pa.RecordBatch]:
        """One batch per page, since Spark would hold thousands of pages given as rows."""
        schema = to_arrow_schema(schemas.RESPONSE_PAGES)
        for page_no, reply in enumerate(pages_of(self.fetch, partition, self.page_size), 1):
            place = f"{self.run}/{partition.completed}/{page_no}/{partition.form}"
            fetch_id = int.from_bytes(blake2b(place.encode(), digest_size=8).digest()) >> 1
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            total = reply.get("total_items")
            values = {"fetch_id": fetch_id, "form": partition.form, "completed": partition.completed,
                      "since": partition.since, "fetched_at": now, "page_no": page_no,
                      "total_items": len(reply["items"]) if total is None else total, "items": reply["items"]}
            yield pa.RecordBatch.from_pylist([values], schema)


class _PageSource(DataSource):
    lists: list[ResponseList]
    fetch: Fetch
    page_size: int
    run: str

    @classmethod
    def name(cls) -> str:
        return "survey_response_pages"

    def schema(self):
        return schemas.RESPONSE_PAGES

    def reader(self, schema) -> DataSourceReader:
        return _PageReader(type(self))


def response_pages(spark: SparkSession, fetch: Fetch, forms: Iterable[str],
                   since_submitted: dt.datetime | None = None, since_landed: dt.datetime | None = None,
                   page_size: int = PAGE_SIZE) -> DataFrame:
    """All response pages of ``forms`` in the layout of landed ``response_pages``.

    ``since_submitted`` and ``since_landed`` are a sync's two cursors.  Reading
    the result again asks the API again; see ``land_responses``.  No forms, or
    forms without responses, give no rows.
    """
    lists = [ResponseList(form, completed, since_submitted if completed else since_landed)
             for form in dict.fromkeys(forms) for completed in (True, False)]
    if not lists:
        return spark.createDataFrame([], schemas.RESPONSE_PAGES)
    run = dt.datetime.now(dt.timezone.utc).isoformat()
    spark.dataSource.register(type("PageSource", (_PageSource,), {
        "lists": lists, "fetch": staticmethod(fetch), "page_size": page_size, "run": run}))
    return spark.read.format(_PageSource.name()).load()


def land_responses(spark: SparkSession, fetch: Fetch, forms: Iterable[str], landing_dir: str, **request) -> None:
    """Fetch all pages once and add them to the landing folder that syncs read.

    ``request`` are the further arguments of ``response_pages``.  Pages appear
    together when all lists are complete; an error reply fails the run and lands
    nothing.
    """
    response_pages(spark, fetch, forms, **request).write.mode("append").parquet(landing_dir)


def http_fetcher(base_url: str, api_token: str, open_url: Callable = urlopen, timeout: float = 60) -> Fetch:
    """Requests to ``<base_url>/forms/<form>/responses`` with a bearer token."""
    def fetch(form: str, completed: bool, page_size: int, since: dt.datetime | None, before: str | None) -> dict:
        query = {"page_size": page_size, "completed": str(completed).lower()}
        if since is not None:
            query["since"] = since.isoformat(timespec="seconds")
        if before is not None:
            query["before"] = before
        request = Request(f"{base_url}/forms/{quote(form, safe='')}/responses?{urlencode(query)}",
                          headers={"Authorization": f"Bearer {api_token}"})
        with open_url(request, timeout=timeout) as reply:
            page = json.loads(reply.read())
        if isinstance(page.get("items"), list):
            page["items"] = [json.dumps(item, ensure_ascii=False) for item in page["items"]]
        return page

    return fetch
