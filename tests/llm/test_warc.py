"""Tests for reading and writing WARC archives, using synthetic pages."""

import gzip
import hashlib
import io
import re
from collections import Counter
from hashlib import sha1

import duckdb
import pytest

from kerbline.llm.queries import archived_pages
from kerbline.llm.statements import ARCHIVED_PAGES
from kerbline.llm.tables import SCHEMAS, load_table
from kerbline.llm.warc import (
    REVISIT_PROFILE,
    read_archives,
    resolve_revisits,
    restore_pages,
    write_archives,
)
from kerbline.llm.warc_records import format_record, parse_records
from tests.llm.samples import make_df

LARGE, SMALL = "é" * 500, "x" * 999
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 100_000
PAGES = [
    (1, "http://a.example/1", LARGE),
    (3, "http://a.example/3", LARGE),
    (3, "http://a.example/3", LARGE),
    (None, "http://a.example/none", LARGE),
    (4, "http://a.example/4", SMALL),
    (4, "http://a.example/4", SMALL),
    (5, None, None),
    (6, "http://a.example/ü\r\nWARC-Type: revisit", ""),
    (7, "http://a.example/7", WARC_LIKE_PAYLOAD),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "crawl"
    write_archives(make_df(spark, PAGES, SCHEMAS["pages"]), str(path))
    return path


def test_payloads_meeting_size_threshold_are_deduplicated_to_max_page_id(spark, folder):
    resolved = resolve_revisits(read_archives(spark, str(folder), with_payloads=False))
    actual = Counter(
        resolved.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ).collect()
    )
    types_and_refs = [
        ("revisit", 3),
        ("response", None),
        ("revisit", 3),
        ("revisit", 3),
        *[("response", None)] * 5,
    ]
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert actual == Counter(
        (page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref)
        for (page_id, payload), type_and_ref in zip(
            payloads, types_and_refs, strict=True
        )
    )


def test_restores_all_pages(spark, folder):
    restored = restore_pages(read_archives(spark, str(folder)))
    assert Counter(restored.drop("url").collect()) == Counter(
        (page_id, html or "") for page_id, _, html in PAGES
    )
    urls = [
        row.url
        for row in restored.filter("page_id IN (5, 6)").orderBy("page_id").collect()
    ]
    assert urls == ["about:blank", "http://a.example/%C3%BC%0D%0AWARC-Type:%20revisit"]


def test_large_payload_is_stored_once_and_revisits_reference_unique_response(folder):
    texts = [
        gzip.decompress(path.read_bytes()).decode() for path in folder.glob("*.warc.gz")
    ]
    assert all(text.startswith("WARC/1.1\r\nWARC-Type: warcinfo\r\n") for text in texts)
    content = "".join(texts)
    assert (
        content.count(LARGE),
        content.count(SMALL),
        content.count(REVISIT_PROFILE),
    ) == (1, 2, 3)
    assert len(set(re.findall("WARC-Record-ID: (<.*>)", content))) == len(PAGES) + len(
        texts
    )
    (response_id,) = set(re.findall("WARC-Refers-To: (<.*>)", content))
    assert f"WARC-Type: response\r\nWARC-Record-ID: {response_id}" in content


def test_revisit_without_response_stays_unresolved(spark, folder):
    orphans = resolve_revisits(read_archives(spark, str(folder)).filter("page_id = 1"))
    assert orphans.select("record_type", "refers_to", "payload").collect() == [
        ("revisit", None, None)
    ]


def test_rejects_truncated_record():
    truncated = gzip.compress(
        gzip.decompress(format_record({"WARC-Type": "response"}, b"payload"))[:-6]
    )
    with pytest.raises(ValueError, match="stated length"):
        list(parse_records(io.BytesIO(truncated)))


def test_rejects_payload_with_digest_mismatch(spark, tmp_path):
    write_archives(
        make_df(spark, PAGES[4:5], SCHEMAS["pages"]), str(tmp_path / "crawl")
    )
    (archive,) = tmp_path.glob("crawl/*.warc.gz")
    archive.write_bytes(
        gzip.compress(gzip.decompress(archive.read_bytes()).replace(b"xxx", b"xyx"))
    )
    with pytest.raises(Exception, match="does not match its digest"):
        read_archives(spark, str(tmp_path / "crawl")).collect()


@pytest.mark.parametrize("copies", [0, 9_000])
def test_handles_empty_input_and_heavily_duplicated_page(spark, tmp_path, copies):
    write_archives(
        make_df(spark, PAGES[:1] * copies, SCHEMAS["pages"]), str(tmp_path / "crawl")
    )
    records = read_archives(spark, str(tmp_path / "crawl"))
    counts = records.selectExpr(
        "count(DISTINCT record_id)", "count_if(record_type = 'response')"
    ).first()
    assert counts == (copies, min(copies, 1))


def test_crawl_with_duplicates_matches_reference_sql_and_brute_force(
    spark, corpus, tmp_path
):
    pages = load_table(spark, corpus, "pages")
    duplicates = pages.filter("page_id % 3 = 0").selectExpr(
        "page_id + 1000", "url", "html"
    )
    pages.union(duplicates).write.parquet(f"{tmp_path}/pages.parquet")
    expected = (
        duckdb.read_parquet(f"{tmp_path}/pages.parquet/*.parquet")
        .query("pages", ARCHIVED_PAGES)
        .fetchall()
    )
    actual = sorted(archived_pages(spark, str(tmp_path)).collect())
    assert actual == sorted(expected)

    payloads = {
        page.page_id: page.html.encode() for page in pages.union(duplicates).collect()
    }
    for page_id, *record in actual:
        payload = payloads[page_id]
        canonical_id = (
            max(pid for pid, body in payloads.items() if body == payload)
            if len(payload) >= 1000
            else page_id
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        assert record == [
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
        ]


def test_rejects_filesystem_unreachable_from_tasks_before_writing(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.archives.link./mount", tmp_path.as_uri())
    with pytest.raises(OSError, match="tasks cannot write"):
        write_archives(
            make_df(session, [(1, "url", "html")], SCHEMAS["pages"]),
            "viewfs://archives/mount/out",
        )
    assert not list(tmp_path.iterdir())
