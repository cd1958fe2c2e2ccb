"""A Spark data source for paged JSON APIs.

``spark.read.format("paged_json").option("url", ".../rides?page={page}")``
returns one row per page, ``(page_no, body)``.  The number of pages is not
known in advance: the planner finds the last page by doubling the page
number until a page comes back empty or missing, then bisecting, which
costs a logarithmic number of requests.  The pages themselves are fetched by
the executors, one input partition per range of ``pagesPerPartition``
pages, so a large API is read in parallel.  Paging assumes no empty page
between filled ones.  ``file://`` URLs work too, which is how the tests
serve pages.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.request

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


def fetch_page(url_template: str, page: int, timeout: float = 30.0, attempts: int = 4, pause: float = 1.0) -> str | None:
    """The page's body, or None when the server says there is no such page.

    Any other failure is tried again after a growing pause and raised in the
    end, so that a server error is never taken for the end of the data.
    """
    url = url_template.replace("{page}", str(page))
    for attempt in range(1, attempts + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.read().decode("utf-8")
        except OSError as error:
            missing = getattr(error, "code", None) in (404, 410) or isinstance(getattr(error, "reason", None), FileNotFoundError)
            if missing:
                return None
            if attempt == attempts:
                raise IOError(f"page {page} could not be read from {url}: {error}") from error
            time.sleep(pause * 2 ** (attempt - 1))


def is_filled(body: str | None) -> bool:
    """Whether a page holds records; anything but a JSON array is an error."""
    if body is None:
        return False
    value = json.loads(body)
    if not isinstance(value, list):
        raise ValueError("a page is not a JSON array")
    return len(value) > 0


def last_page(url_template: str, first: int = 1, timeout: float = 30.0) -> int:
    """The last filled page (``first - 1`` when even the first is empty)."""
    if not is_filled(fetch_page(url_template, first, timeout)):
        return first - 1
    good, step = first, 1
    while is_filled(fetch_page(url_template, first + step, timeout)):
        good, step = first + step, step * 2
    bad = first + step
    while bad - good > 1:
        mid = (good + bad) // 2
        if is_filled(fetch_page(url_template, mid, timeout)):
            good = mid
        else:
            bad = mid
    return good


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.first = int(options.get("firstPage", "1"))
        self.per_partition = int(options.get("pagesPerPartition", "16"))
        self.timeout = float(options.get("timeout", "30"))

    def partitions(self):
        end = last_page(self.url, self.first, self.timeout)
        return [PageRange(a, min(a + self.per_partition - 1, end))
                for a in range(self.first, end + 1, self.per_partition)] or [PageRange(1, 0)]

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            body = fetch_page(self.url, page, self.timeout)
            if body is None:
                raise IOError(f"page {page} disappeared while reading")
            yield (page, body)


class PagedJsonSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return "page_no bigint, body string"

    def reader(self, schema) -> PagedJsonReader:
        return PagedJsonReader(dict(self.options))


def register(spark: SparkSession) -> None:
    """Register the ``paged_json`` format with the session.  The module is
    shipped to the Python workers with the tasks, so they need not have the
    package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedJsonSource)
