import random

import regex

from lodgemart.functions.text import (
    WHITE_SPACE,
    as_label,
    clean_email,
    digits_of,
    is_valid_email,
    title_case,
    trim_ws,
)
from tests.support import assert_column_transform

WORD_DELIMITERS = WHITE_SPACE + '[](){}/|\\<>!?@"^#$&~_,.:;*%+-'


def generate_random_texts(alphabet, count=1500):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(count)]


def to_title_case(text):
    return "".join(
        char.upper() if prev_char in WORD_DELIMITERS else char.lower()
        for prev_char, char in zip(" " + text, text)
    )


def test_whitespace_constant_matches_unicode_property():
    bmp_chars = "".join(map(chr, range(0x10000)))
    assert sorted(WHITE_SPACE) == regex.findall(r"\p{White_Space}", bmp_chars)


def test_trim_strips_all_and_only_surrounding_whitespace(spark):
    texts = generate_random_texts([*WHITE_SPACE, *"a!~é🌴\0\x1f\x7f​" * 3])
    assert_column_transform(
        spark, trim_ws, {text: text.strip(WHITE_SPACE) for text in texts} | {None: None}
    )


def test_title_case_capitalizes_after_punctuation_but_not_apostrophes_or_digits(spark):
    cases = {
        "walk-in GUEST": "Walk-In Guest",
        "coffee (hot)": "Coffee (Hot)",
        "captain's 2ND loft": "Captain's 2nd Loft",
        "éTÉ/été": "Été/Été",
        "a_ b": "A_ B",
        "": "",
        None: None,
    }
    assert_column_transform(spark, title_case, cases)


def test_title_case_matches_reference_implementation(spark):
    texts = generate_random_texts(
        [*WORD_DELIMITERS, *"aAbB -_" * 12, *"éÉ'1=`"]
    ) + generate_random_texts("aA -_\t")
    assert_column_transform(
        spark, title_case, {text: to_title_case(text) for text in texts}
    )


def test_title_case_handles_long_strings(spark):
    texts = [
        words * 20_000 + "End"
        for words in ("Long Note ", "long-NOTE ", "crème brûlée ")
    ]
    assert_column_transform(
        spark, title_case, {text: to_title_case(text) for text in texts}
    )


def test_empty_label_becomes_null(spark):
    assert_column_transform(spark, as_label, {"": None, None: None, "gold": "Gold"})


def test_emails_are_normalized_and_validated_by_format(spark):
    # These email addresses are synthetic test data.
    assert_column_transform(
        spark,
        clean_email,
        {"\t Ana @Mail.test\n": "ana@mail.test", " ": "", None: None},
    )
    invalid = ["a@b", "a@.b", "a@b.", "@b.c", "a@@b.c", "a\t@b.c", "a@b.c\n", "", None]
    valid = ["a@b.c", "é@b..", "a.b@c.d.e"]
    assert_column_transform(
        spark,
        is_valid_email,
        dict.fromkeys(invalid, False) | dict.fromkeys(valid, True),
    )


def test_digits_of_keeps_only_ascii_digits(spark):
    assert_column_transform(
        spark, digits_of, {"+62 (81) 1-٣": "62811", "n/a": "", None: None}
    )
