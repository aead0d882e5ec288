"""All pages, forged records and corrupt files in this module are synthetic test data."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from lodgemart.llm.queries import archived_pages
from lodgemart.llm.warc_reader import list_archives, read_warc
from lodgemart.llm.warc_writer import write_warc, list_committed_archives
from tests.llm import corpus
from tests.support import table


def record(block, claimed=None):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n lines\r\nContent-Length: %d\r\n\r\n"
    return header % (claimed or len(block)) + block + b"\r\n\r\n"


def create_pages_df(spark, rows):
    return corpus.with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


def build_expected_rows(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    pages_with_id = sorted(page for page in payloads if page[0] is not None)
    min_id_by_payload = {
        payload: page_id for page_id, payload in reversed(pages_with_id)
    }
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_response = page_id in (None, min_id_by_payload.get(payload))
        type_and_ref = (
            ("response", None)
            if is_response
            else ("revisit", min_id_by_payload[payload])
        )
        yield page_id, len(payload), digest, *type_and_ref


EDGE_CASE_PAGES = [
    (0, "http://example.com/a b\r\nWARC-Type: forged", "<p>é😀</p>"),
    (1, None, "<p>é😀</p>"),
    (2, "", None),
    (3, "http://example.com/ü", ""),
    (4, "http://example.com/inner", (record(b"inner") * 40).decode()),
    (
        5,
        "http://example.com/liar",
        record(b"\r\n\r\n", claimed=10**17).decode() + "WARC/1.1\r\n",
    ),
    (6, "http://example.com/long", corpus.generate_text(0, 5000)),
    (-7, "http://example.com/twice", "\x00twice"),
    (-7, "http://example.com/twice", "\x00twice"),
    (None, "http://example.com/nameless", "\x00twice"),
    *((n, "http://example.com/hot", "hot") for n in range(10, 40)),
]


def test_sample_round_trips(spark, sample_data):
    rows = [
        tuple(row.values()) for row in corpus.stored(sample_data, "pages").to_pylist()
    ]
    assert Counter(archived_pages(spark, sample_data).collect()) == Counter(
        build_expected_rows(rows)
    )


def test_edge_case_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, at_any_size
):
    data_dir = corpus.write_table(
        create_pages_df(spark, EDGE_CASE_PAGES), tmp_path, "pages"
    )
    assert Counter(archived_pages(spark, data_dir).collect()) == Counter(
        build_expected_rows(EDGE_CASE_PAGES)
    )


@pytest.mark.parametrize("compress", [False, True])
def test_small_splits_preserve_payloads_and_small_payloads_are_not_deduplicated(
    spark, tmp_path, compress
):
    output_dir = str(tmp_path / "web archives")
    write_warc(
        create_pages_df(spark, EDGE_CASE_PAGES),
        output_dir,
        100,
        compress,
        file_bytes=8000,
    )
    actual = read_warc(
        list_committed_archives(spark, output_dir), split_bytes=701
    ).collect()
    assert Counter((row.page_id, bytes(row.payload)) for row in actual) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    urls = {row.page_id: row.url for row in actual}
    assert (urls[0], urls[1]) == (
        "http://example.com/a%20b%0D%0AWARC-Type:%20forged",
        "urn:page:1",
    )


@pytest.mark.parametrize("split_bytes", [37, 10**6])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, split_bytes
):
    def make_gzip_member(data):
        return gzip.compress(data, compresslevel=0)

    nested_record = record(b"inner")
    # The forged records in the second payload end exactly where the next real record starts.
    payloads = [
        b"first",
        (nested_record * 5)[:-4],
        make_gzip_member(nested_record) * 5,
        b"",
        nested_record,
    ]
    (tmp_path / "plain file.warc").write_bytes(b"".join(map(record, payloads)))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(make_gzip_member(record(p)) for p in payloads)
    )
    (tmp_path / "empty.warc").touch()
    records_df = read_warc(list_archives(spark, str(tmp_path)), split_bytes).orderBy(
        "path", "offset"
    )
    assert [bytes(row.payload) for row in records_df.collect()] == payloads * 2


@pytest.mark.parametrize(
    "content", [(record(b"x") * 3)[:-9], record(b"x") + b"?" + record(b"y")]
)
def test_corrupt_file_raises_instead_of_dropping_records(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="no whole record at byte"):
        read_warc(list_archives(spark, str(tmp_path)), split_bytes=100).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = corpus.write_table(create_pages_df(spark, []), tmp_path, "pages")
    assert archived_pages(spark, data_dir).collect() == []
