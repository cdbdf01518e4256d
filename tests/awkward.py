"""Small synthetic tables with many ties, boundary values and duplicates.

Values are sampled from short lists with a fixed seed, so keys collide and timestamps fall exactly
on the boundaries that the jobs use.
"""

import random
from datetime import timedelta

from tests.builders import (
    parse_utc,
    make_feed_record,
    make_image,
    make_dump_line,
    to_epoch_millis,
    make_raw_image,
    make_review,
)

# The last two sort one way by code point and the other way in UTF-16.
_EDGE_CASE_IDS = ["", "a", "A", "A ", "007", "～", "\U0001f600"]
_WORDS = [
    "good",
    "GOOD",
    "bad",
    "don't",
    "Überall",
    "<br />",
    "<BR />",
    "très",
    "42nd",
    "ΟΔΟΣ",
]
_TIMESTAMPS = [
    None,
    parse_utc("1970-01-02"),
    parse_utc("2022-12-31T23:59:59"),
    parse_utc("2023-01-01"),
    parse_utc("2023-01-29"),
    parse_utc("2023-12-31T23:59:59"),
    parse_utc("2024-01-01"),
    parse_utc("2024-01-01T00:00:01"),
    parse_utc("2024-06-30T23:59:59"),
    parse_utc("2024-07-01"),
    parse_utc("2024-07-29T12:00"),
    parse_utc("2025-01-01"),
]
_LOAD_TIMES = [
    parse_utc("2024-01-08"),
    parse_utc("2024-01-08T01:00"),
    parse_utc("2024-01-08T01:00:01"),
    parse_utc("2024-06-30T23:59:59"),
    parse_utc("2024-07-01"),
    parse_utc("2024-12-01"),
]
_FILES = [
    "a.jsonl.gz",
    "b/a.jsonl.gz",
    "b/c d.jsonl.gz",
    "B.jsonl.gz",
    "e.JSONL.GZ",
    "f.txt",
]
_LOADED_FILES = [
    ("B.jsonl.gz", "1"),
    ("a.jsonl.gz", None),
    ("gone", "2"),
    ("f.txt", "old"),
]
# Deliberately corrupted lines.
_MALFORMED_LINES = [
    "",
    "null",
    "[{}]",
    '{"rating": 5',
    '{"rating": 5,}',
    "{'rating': 5}",
    "{}{}",
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    reviews = _generate_reviews(rng)
    return {
        "reviews": reviews,
        "review_images": _generate_images(rng, reviews),
        "review_feed": _generate_feed(rng),
        "dump_lines": _generate_dump_lines(rng),
        "dump_files": _generate_file_listing(rng),
        "ingested_files": [
            {
                "file_name": name,
                "checksum": checksum,
                "ingested_at": rng.choice(_LOAD_TIMES),
            }
            for name, checksum in _LOADED_FILES * 2
        ],
    }


def _generate_key(rng: random.Random) -> dict:
    return {
        "asin": rng.choice(_EDGE_CASE_IDS + ["hot"] * 8 + [f"p{n}" for n in range(10)]),
        "user_id": rng.choice(
            _EDGE_CASE_IDS + ["bot"] * 8 + [f"u{n}" for n in range(10)]
        ),
        "parent_asin": rng.choice(["", "A", "hot"] * 6 + [f"f{n}" for n in range(13)]),
    }


def _generate_text(rng: random.Random) -> str:
    text = " ".join(rng.choices(_WORDS, k=rng.randrange(4)))
    return text.ljust(rng.choice([0, 0, 99, 100, 500, 2000]), "\U0001f600")


def _generate_reviews(rng: random.Random) -> list[dict]:
    rows = [
        make_review(
            **_generate_key(rng),
            title=rng.choice(["", " ", "title"]),
            text=_generate_text(rng),
            rating=rng.choice([0, 1, 1, 2, 3, 4, 5, 5, 5, 200]),
            helpful_vote=rng.choice([None, -3, 0, 1, 1, 7, 2**40]),
            verified_purchase=rng.random() < 0.4,
            timestamp=rng.choice(_TIMESTAMPS),
            ingest_ts=rng.choice(_LOAD_TIMES),
        )
        for _ in range(900)
    ]
    replayed_rows = [
        row | {"insert_seq": make_review()["insert_seq"]}
        for row in rng.choices(rows, k=60)
    ]
    chain_rows = [
        make_review(asin=f"link{n // 2}", parent_asin=f"joint{(n + 1) // 2}")
        for n in range(12)
    ]
    ring_rows = [
        make_review(
            user_id=f"ring{user}", asin=f"bought{product}", verified_purchase=False
        )
        for user in range(6)
        for product in range(user // 2, user // 2 + 4)
    ]
    # Not a review ring: three matching reviews, but only two distinct products.
    non_ring_rows = [
        make_review(
            user_id=user, asin=asin, parent_asin=parent, verified_purchase=False
        )
        for user in ("pair0", "pair1")
        for asin, parent in [("twice", "old"), ("twice", "new"), ("once", "old")]
    ]
    rating_drop_rows = [
        make_review(
            asin="worse", user_id=f"{day}-{i}", rating=rating, timestamp=parse_utc(day)
        )
        for day, rating in [("2024-06-30", 5), ("2024-07-01", 2)]
        for i in range(5)
    ]
    return (
        rows + replayed_rows + chain_rows + ring_rows + non_ring_rows + rating_drop_rows
    )


def _generate_images(rng: random.Random, reviews: list[dict]) -> list[dict]:
    parent_reviews = rng.choices(reviews, k=200) + [
        _generate_key(rng) for _ in range(20)
    ]
    return [
        make_image(
            **{name: review[name] for name in ("asin", "user_id", "parent_asin")},
            small_image_url=rng.choice([None, "", "small", "small", "small"]),
            large_image_url=rng.choice([None, "", "shared", f"own{i}", f"own{i}"]),
            attachment_type=rng.choice([None, "IMAGE", "VIDEO", "video"]),
            ingest_ts=rng.choice(_LOAD_TIMES),
        )
        for i, review in enumerate(parent_reviews)
    ]


def _generate_raw_values(rng: random.Random) -> dict:
    return {
        name: value or rng.choice([None, ""])
        for name, value in _generate_key(rng).items()
    } | {
        "title": rng.choice([None, "12", "title"]),
        "text": rng.choice(
            [None, "", "one<br /><br />two", "one<br /><br /><br />two"]
        ),
        "rating": rng.choice(
            [1.0, 1.0, 2.9, 3.0, 4.7] * 4 + [None, -0.5, 0.0, 255.0, 255.5]
        ),
        "helpful_vote": rng.choice(
            [None, "3", "-2", "007", " \t", "NULL"] * 4 + [" 7 ", "+1"]
        ),
        "verified_purchase": rng.choice([None, True, False]),
        "images": rng.choice(
            [
                None,
                [],
                [],
                [make_raw_image(str(rng.random())), None],
                [dict.fromkeys(make_raw_image())],
            ]
            * 3
            + [[None]]
        ),
    }


def _generate_feed(rng: random.Random) -> list[dict]:
    received_at, rows = parse_utc("2025-01-01"), []
    for _ in range(500):
        received_at += timedelta(seconds=rng.choice([0, 0, 0, 1, 600, 1800]))
        delay = rng.choice(
            [0, 0, 0, 600, 1800, 1801, 86_400, 86_401, -1, 10**7, 10**10]
        )
        event_time_ms = int(received_at.timestamp() - delay) * 1000 + rng.choice(
            [0, 999]
        )
        row = make_feed_record(
            **_generate_raw_values(rng),
            received_at=received_at,
            timestamp=rng.choice(
                [event_time_ms] * 12 + [None, to_epoch_millis("2025-01-01")]
            ),
        )
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    return rows


def _generate_dump_lines(rng: random.Random) -> list[dict]:
    def generate_line() -> str:
        if rng.random() < 0.08:
            return rng.choice(_MALFORMED_LINES)
        event_time = rng.choice(_TIMESTAMPS)
        event_time_ms = event_time and int(event_time.timestamp()) * 1000 + rng.choice(
            [0, 999]
        )
        invalid_overrides = [
            {"rating": "five"},
            {"asin": 7},
            {"images": [{}]},
            {"timestamp": -1},
        ]
        overrides = rng.choice(
            [{}, {"title": ...}, {"Extra": [1]}, {"helpful_vote": 4}] * 8
            + invalid_overrides
        )
        return make_dump_line(
            **_generate_raw_values(rng) | {"timestamp": event_time_ms} | overrides
        )

    return [
        {"file_path": path, "line_no": line_no, "line": generate_line()}
        for path in [*_FILES, "unlisted.jsonl.gz"]
        for line_no in range(1, 90)
    ]


def _generate_file_listing(rng: random.Random) -> list[dict]:
    return [
        {
            "file_path": path,
            "file_name": path.split("/")[-1],
            "size_bytes": 1,
            "checksum": checksum,
            "arrived_at": rng.choice(_LOAD_TIMES),
        }
        for path, checksum in zip([*_FILES, "without_lines.jsonl.gz"], "0021345")
    ]
