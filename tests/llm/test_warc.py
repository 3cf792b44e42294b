import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from lakeconform.llm import jobs, jobs_sql, warc
from lakeconform.runtime import create_local_df
from tests.llm.corpus import collect_by_id, prose, with_clashing_columns
from tests.support import assert_tables_equal, rows, run_sql

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic test pages, some of which contain text that looks like WARC syntax.
SHARED = "é" * 50
DECEPTIVE = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" * 5
PAGES = [
    (7, "https://a.test/7", SHARED),
    (3, "https://a.test/3", SHARED),
    (3, "https://a.test/3", SHARED),
    (9, None, SHARED),
    (None, "https://a.test/none", SHARED),
    (10, "https://a.test/a b\r\nWARC-Type: revisit", DECEPTIVE),
    (11, "https://a.test/11", DECEPTIVE),
    *(
        (page_id, f"https://a.test/{page_id}", html)
        for page_id, html in enumerate([None, "", "y" * 99, "y" * 99], 20)
    ),
    *(
        (page_id, f"https://b.test/{page_id}", prose(page_id))
        for page_id in range(30, 50)
    ),
]


def make_responses_df(spark, pages):
    return warc.build_response_records(
        with_clashing_columns(create_local_df(spark, pages, PAGE_SCHEMA))
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("web") / "archives")
    warc.write_deduplicated(make_responses_df(spark, PAGES), path, archive_bytes=8_000)
    return path


def test_round_trip_restores_payloads_from_original_records(spark, archives):
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, archives))
    assert rows(resolved_df, "page_id", "payload") == rows(
        make_responses_df(spark, PAGES), "page_id", "payload"
    )
    revisits_df = resolved_df.where("record_type = 'revisit'")
    assert rows(revisits_df, "page_id", "refers_to") == [
        (None, 3),
        (7, 3),
        (9, 3),
        (11, 10),
    ]
    rows_by_id = collect_by_id(resolved_df, "page_id")
    assert (rows_by_id[7]["original_record_id"], rows_by_id[7]["original_url"]) == (
        rows_by_id[3]["record_id"],
        "https://a.test/3",
    )
    assert (rows_by_id[9]["url"], rows_by_id[10]["url"]) == (
        "about:blank",
        "https://a.test/a%20b%0D%0AWARC-Type:%20revisit",
    )


def test_salted_deduplication_keeps_one_response_per_payload(spark, tmp_path, crowded):
    path = str(tmp_path / "archives")
    warc.write_deduplicated(
        make_responses_df(
            spark, [(i, f"https://a.test/{i}", SHARED) for i in range(90)]
        ),
        path,
    )
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, path))
    expected = [(i, 0 if i else None, SHARED.encode()) for i in range(90)]
    assert rows(resolved_df, "page_id", "refers_to", "payload") == expected


def test_each_record_is_a_gzip_member_with_correct_length_and_digest(archives):
    files = list(Path(archives).glob("[!.]*.warc.gz"))
    members = []
    for remaining in map(Path.read_bytes, files):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(files) > 1 and len(members) == len(PAGES)
    assert sum(DECEPTIVE.encode() in member for member in members) == 1
    for member in members:
        header, block = re.fullmatch(
            rb"WARC/1.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", member, re.DOTALL
        ).groups()
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n"))
        assert int(fields["Content-Length"]) == len(block)
        assert (
            fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        assert (
            ("WARC-Profile" in fields)
            == ("WARC-Refers-To" in fields)
            == (fields["WARC-Type"] == "revisit")
        )


def test_revisit_is_promoted_to_response_when_original_is_filtered_out(
    spark, archives, tmp_path
):
    orphaned_df = warc.read_archives(spark, archives).where("page_id IN (7, 9)")
    assert (
        rows(warc.resolve_revisits(orphaned_df), "payload", "refers_to")
        == [(None, None)] * 2
    )
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, archives)).where(
        "page_id IN (7, 9)"
    )
    warc.write_deduplicated(resolved_df, str(tmp_path / "new"))
    rewritten = rows(
        warc.read_archives(spark, str(tmp_path / "new")),
        "page_id",
        "record_type",
        "original_url",
    )
    assert rewritten == [(7, "response", None), (9, "revisit", "https://a.test/7")]


@pytest.mark.parametrize(
    "pages",
    [
        [],
        [(1, "https://a.test/", "long " * 3_500_000), (2, "https://a.test/", "short")],
    ],
)
def test_handles_empty_input_and_very_large_page(spark, tmp_path, pages):
    warc.write_deduplicated(make_responses_df(spark, pages), str(tmp_path / "new"))
    sizes_df = warc.read_archives(spark, str(tmp_path / "new")).selectExpr(
        "page_id", "length(payload)"
    )
    assert rows(sizes_df) == [(page_id, len(html)) for page_id, _, html in pages]


def test_raises_on_existing_output_or_truncated_archive(spark, archives, tmp_path):
    with pytest.raises(AnalysisException):
        warc.write_archives(make_responses_df(spark, PAGES), archives)
    decompressed = gzip.decompress(
        max(map(Path.read_bytes, Path(archives).glob("[!.]*.warc.gz")), key=len)
    )
    # Deliberately truncate the last record.
    (tmp_path / "cut.warc").write_bytes(decompressed[:-20])
    with pytest.raises(PythonException, match="cut short"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_job_matches_sql(spark, tmp_path):
    pages = {page[0]: page for page in PAGES if page[0]}.values()
    pages_df = create_local_df(spark, pages, PAGE_SCHEMA)
    pages_df.toPandas().to_parquet(tmp_path / "pages.parquet")
    assert_tables_equal(
        jobs.archive_pages(spark, str(tmp_path)),
        run_sql(str(tmp_path), jobs_sql.ARCHIVED_PAGES_SQL),
    )
