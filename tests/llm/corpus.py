"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "de": "sch ung keit ein ber ü ö tz pf lich".split(),
    "en": "th ing wh ly ble ea ou tion sh ed".split(),
    "es": "ción ñ ado os mente rr ll ez í ja".split(),
    "fr": "eau é è oi aux ç ier elle que ê".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "12345 !!!",
    "one",
    "Two  words",
    "tab\tand\n\nbreaks \n it's\r\nthey'll  ",
    "É ß İstanbul ΟΔΟΣ é ﬁ Ⅻ ① ｆｕｌｌ",
    "日本語のテキスト 😀👩\u200d👩\u200d👧 \U00020000",
    "nul\x00 and\xa0no-break em\x85next ▁mark",
    "a  <|endoftext|> b<|startoftext|>\n<s> </s> <unk> <0x41>",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    a b block bucket candidates cell cells component_id count findings fingerprint first_id found
    group ids key kind label leader length offset owner payload place pool query_id rank repository
    row salt score sha1 shard size spans start text_hash vector _bits _found _place _salt _word
""".split()


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ".\n"]) for word in words
    ).strip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (n, text, "en", f"site{n}", text and len(text) or None)
        for n, text in enumerate(texts)
    ]


def make_edge_case_rows(long_words: int = 200_000) -> list[tuple]:
    """Build rows with edge-case and very long texts, a duplicate row, a duplicate ID and nulls."""
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, long_words),
            *(generate_text(n, 60) for n in range(1, 20)),
        ]
    )
    return [
        *rows,
        rows[-1],
        (rows[-2][0], generate_text("rival", 40), None, None, None),
        (None, generate_text("nameless", 40), "en", "site0", 1),
        (-5, generate_text("negative", 40), "en", "site0", 1),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def write_table(df: DataFrame, data_dir: Path, name: str) -> str:
    df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def stored(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in stored(data_dir, "documents").to_pylist()
    }


def generate_fuzz_texts(
    seed: int, parts: Sequence[str], count: int, max_parts: int
) -> list[str]:
    """Generate random concatenations of ``parts`` to exercise unanticipated edge cases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, max_parts))) for _ in range(count)
    ]
