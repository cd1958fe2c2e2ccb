"""The paged JSON data source, serving pages from files written here."""

import io
import json
import os
import tempfile
import urllib.error

import pytest
from fleetline.sources import paged_api
from fleetline.sources.tables import read_table


def test_last_page_by_doubling_and_bisection():
    folder = tempfile.mkdtemp(prefix="pages-")
    for n in range(1, 12):
        with open(os.path.join(folder, f"page-{n}.json"), "w") as f:
            json.dump([{"n": n}], f)
    with open(os.path.join(folder, "page-12.json"), "w") as f:
        f.write("[]")
    template = f"file://{folder}/page-{{page}}.json"
    assert paged_api.last_page(template) == 11
    assert paged_api.last_page(template, first=12) == 11
    assert paged_api.last_page(f"file://{folder}/none-{{page}}.json") == 0


class Answer(io.BytesIO):
    """A made-up server answer."""


def serve(monkeypatch, fails):
    """Forty filled pages; ``fails(page)`` gives the status code of a failure or None."""
    def urlopen(url, timeout):
        page = int(url.rsplit("/", 1)[1])
        code = fails(page) or (None if page <= 40 else 404)
        if code:
            raise urllib.error.HTTPError(url, code, "made up", None, None)
        return Answer(b'[{"n": 1}]')

    monkeypatch.setattr(paged_api.urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(paged_api.time, "sleep", lambda seconds: None)


def test_a_server_error_is_not_the_end_of_the_data(monkeypatch):
    serve(monkeypatch, lambda page: 500 if page == 3 else None)
    with pytest.raises(IOError, match="page 3"):
        paged_api.last_page("http://api.example/{page}")


def test_a_passing_server_error_is_tried_again(monkeypatch):
    failures = [503, 503]
    serve(monkeypatch, lambda page: failures.pop() if page == 3 and failures else None)
    assert paged_api.last_page("http://api.example/{page}") == 40


def test_broken_json_is_an_error():
    with pytest.raises(ValueError):
        paged_api.is_filled('[{"n": 1}')
