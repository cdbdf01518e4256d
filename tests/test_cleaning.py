"""Parsing and cleaning of dump lines. All lines are synthetic, many deliberately malformed."""

import json
import random

import pytest
from pyspark.sql.functions import col

from starledger.functions.strict_json import is_single_object
from starledger.operators.cleaning import clean_lines
from starledger.quality.dump_audits import field_profile
from tests.builders import (
    parse_utc,
    columns,
    make_input_df,
    make_dump_line,
    to_epoch_millis,
    make_raw_image,
)
from tests.comparing import collect_sorted_rows

IMAGE_WITHOUT_TYPE = {
    name: url for name, url in make_raw_image().items() if name != "attachment_type"
}
# Each case is (input line, column to check, expected value).
CASES = [
    *(
        (text, "reason", "bad_json")
        for text in ["", "  ", "null", "5", '"{}"', f"[{make_dump_line()}]"]
    ),
    *(
        (make_dump_line() + suffix, "reason", "bad_json")
        for suffix in [make_dump_line(), ",", " x", "]}", f",{make_dump_line()}"]
    ),
    (make_dump_line()[:-1], "reason", "bad_json"),
    (make_dump_line()[:-1] + ",}", "reason", "bad_json"),
    (make_dump_line().replace('"', "'"), "reason", "bad_json"),
    (make_dump_line(rating=float("nan")), "reason", "bad_json"),
    ('{"rating": 05}', "reason", "bad_json"),
    ('{"rating": 5, "text": "raw\ttab"}', "reason", "bad_json"),
    ('{"rating": "five", "text": }', "reason", "bad_json"),
    *(
        (make_dump_line(rating=value), "reason", "bad_type")
        for value in ["5", "NaN", "", True, [5]]
    ),
    *(
        (make_dump_line(asin=value), "reason", "bad_type")
        for value in [7, False, [], {}]
    ),
    *(
        (make_dump_line(timestamp=value), "reason", "bad_type")
        for value in ["1", 1.0, 1.5, 1e30]
    ),
    *(
        (make_dump_line(helpful_vote=value), "reason", "bad_type")
        for value in [True, [1], {}]
    ),
    *(
        (make_dump_line(verified_purchase=value), "reason", "bad_type")
        for value in ["true", 1]
    ),
    *(
        (make_dump_line(images=value), "reason", "bad_type")
        for value in ["", make_raw_image(), ["url"], [[]]]
    ),
    (
        make_dump_line(images=[make_raw_image(), {"large_image_url": 3}]),
        "reason",
        "bad_type",
    ),
    *(
        (make_dump_line(rating=value), "reason", "bad_rating")
        for value in [..., None, -0.1, 255.1, 1e300]
    ),
    *(
        (make_dump_line(timestamp=t), "reason", "bad_timestamp")
        for t in [-1, to_epoch_millis("2106-01-01"), 10**25]
    ),
    *(
        (make_dump_line(helpful_vote=value), "reason", "bad_helpful_vote")
        for value in [
            "n/a",
            "1,204",
            " null ",
            " 7 ",
            "7\n",
            "+7",
            "٣",
            3.0,
            2**63,
            str(2**63),
        ]
    ),
    *(
        (make_dump_line(images=[make_raw_image()], text=text), "reason", "missing_text")
        for text in [..., None]
    ),
    *(
        (make_dump_line(images=[first, make_raw_image()]), "reason", "bad_image")
        for first in [None, {}, IMAGE_WITHOUT_TYPE]
    ),
    (
        make_dump_line(rating=300, timestamp=-1, helpful_vote="?"),
        "reason",
        "bad_rating",
    ),
    (f" {make_dump_line()}\r", "reason", None),
    (make_dump_line(images=[make_raw_image(), None, {}]), "reason", None),
    (make_dump_line(damage="x", items=[1], Rating="other"), "reason", None),
    ('{"rating": 1, "extra": {"a": 1, "a": 2}, "rating": 2}', "rating", 2),
    *(
        (make_dump_line(rating=raw), "rating", expected)
        for raw, expected in [(4.7, 4), (0, 0), (255, 255)]
    ),
    *(
        (make_dump_line(helpful_vote=missing), "helpful_vote", None)
        for missing in [..., None, "", " \t", "NuLL"]
    ),
    *(
        (make_dump_line(helpful_vote=vote), "helpful_vote", int(vote))
        for vote in [3, "007", "-2", 2**63 - 1]
    ),
    (
        make_dump_line(timestamp=1598567408138),
        "timestamp",
        parse_utc("2020-08-27T22:30:08"),
    ),
    (
        make_dump_line(timestamp=to_epoch_millis("2106-01-01") - 1),
        "timestamp",
        parse_utc("2105-12-31T23:59:59"),
    ),
    (make_dump_line(timestamp=None), "timestamp", None),
    *(
        (make_dump_line(asin=text), "asin", text)
        for text in ["0012", "true", "[x]", " A "]
    ),
    *((make_dump_line(user_id=missing), "user_id", "") for missing in [..., None]),
    (make_dump_line(verified_purchase=...), "verified_purchase", False),
    (make_dump_line(text="a<br /><br />b"), "text", "a<br /><br />b"),
    (
        make_dump_line(text="a<br /><br /><br />b", images=[make_raw_image()]),
        "text",
        "a\n<br />b",
    ),
    (
        make_dump_line(images=[make_raw_image("first"), make_raw_image("second")]),
        "image",
        make_raw_image("first"),
    ),
    (
        make_dump_line(images=[dict.fromkeys(make_raw_image())]),
        "image",
        dict.fromkeys(make_raw_image()),
    ),
    *((make_dump_line(images=missing), "image", None) for missing in [..., None, []]),
]


def make_dump_lines_df(spark, texts):
    rows = [
        {"file_path": "f", "line_no": n, "line": text} for n, text in enumerate(texts)
    ]
    return make_input_df(spark, "dump_lines", rows)


@pytest.fixture(scope="module")
def cleaned(spark):
    cleaned_df = clean_lines(make_dump_lines_df(spark, [text for text, _, _ in CASES]))
    return cleaned_df.toArrow().sort_by("line_no").to_pylist()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_line_is_cleaned_or_rejected(cleaned, number):
    text, column, expected = CASES[number]
    assert cleaned[number][column] == expected, text
    if column != "reason":
        assert cleaned[number]["reason"] is None, text


def test_rejected_lines_preserve_raw_text(cleaned):
    for record, (text, _, _) in zip(cleaned, CASES):
        assert record["line"] == (text if record["reason"] else None)


def test_json_validation_matches_python_parser_on_fuzzed_lines(spark):
    def mutate(text):
        start = rng.randrange(len(text) + 1)
        insertion = "".join(rng.choices("{}[]\",:\\' \t0.-ex/", k=rng.randrange(3)))
        return text[:start] + insertion + text[start + rng.randrange(3) :]

    def parses_as_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(0)
    seeds = [
        make_dump_line(images=[make_raw_image()], text='say "hi" \\ é'),
        '{"a": [1.5, {"b": null}]}',
        "{}",
    ]
    texts = sorted({mutate(rng.choice(seeds)) for _ in range(6000)})
    expected = [(text, parses_as_json_object(text)) for text in texts]
    assert 500 < sum(is_valid for _, is_valid in expected) < len(texts) - 500

    validated_df = columns(spark, line=texts).withColumn(
        "ok", is_single_object(col("line"))
    )
    assert collect_sorted_rows(validated_df) == expected
    reasons = collect_sorted_rows(
        clean_lines(make_dump_lines_df(spark, texts)), "line_no", "reason"
    )
    assert [
        (texts[line_no], reason != "bad_json") for line_no, reason in reasons
    ] == expected


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    texts = [
        '{"x": 1, "x": "1", "a\\"b": "[", "X": {"n": 1, "n": 2}}',
        '{"x": "true"}',
        "{x}",
    ]
    profile_df = field_profile(make_dump_lines_df(spark, texts)).filter(
        "json_type != 'absent'"
    )
    assert collect_sorted_rows(profile_df) == [
        ("X", "object", 1, 1),
        ('a"b', "string", 1, 1),
        ("x", "string", 2, 1),
    ]
