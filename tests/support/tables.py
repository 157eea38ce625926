"""A small edge-case dataset. All text, including the corrupted values, is synthetic."""

import random
from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linetally.sources.topics import DEFAULT_TOPIC

START = datetime(2025, 3, 4, tzinfo=timezone.utc)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMNS = {
    "corpus_files": {
        "file_id": "i8",
        "file_name": "str",
        "genre": "str",
        "added_at": _TIMESTAMP_TYPE,
    },
    "corpus_lines": {"file_id": "i8", "line_no": "i8", "line": "str"},
    "documents": {"doc_id": "i8", "text": "str", "lang": "str"},
    "inbox_files": {
        "file_id": "i8",
        "folder": "str",
        "file_name": "str",
        "modified_at": _TIMESTAMP_TYPE,
        "body": "str",
    },
    "stored_phrase_sizes": {"phrase": "str", "size": "i4"},
    "stored_word_counts": {"word": "str", "count": "i4"},
    "stored_word_sizes": {"word": "str", "size": "i4"},
    "topic_records": {
        "msg_offset": "i8",
        "topic": "str",
        "msg_partition": "i4",
        "msg_key": "binary",
        "msg_value": "binary",
        "msg_ts": _TIMESTAMP_TYPE,
        "ts_type": "i4",
    },
    "word_lists": {"list_name": "str", "term": "str"},
}

_WORDS = [
    *["the"] * 12,
    *"The tide lamp LAMP o'er what? 007 1e3 null NaN café Ночь λόγος 😀 \uff5e".split(),
    *"harbour harboar herboar herbear lanterns lanthrns lamp-light cafe\u0301".split(),
    "in\tside",
    "no\u00a0break",
]
_SEPARATORS = [
    *[" "] * 8,
    ", ",
    " ,",
    "  ",
    "...",
    ". ",
    ": ",
    ";",
    "!",
    " (",
    ") ",
    "[",
    "]",
]
_EDGE_CASE_LINES = [
    *["<ADA>\t<3%>", "<BO>\t<40%>", "</ADA>"] * 3,
    *[
        None,
        "",
        " \t ",
        "...",
        "<>",
        "<A/B>\t<1%>",
        "<ADA>\t<3%> ",
        "\t<ACT>",
        "\x00tide\x1f",
    ],
    *[
        "tide \u0085",
        "\u2028",
        "\ufefflamp",
        "\tThe tide came in.",
        "The tide came in. ",
    ],
]


def write_tables(data_dir: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in _COLUMNS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(_COLUMNS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows with nulls, gaps, duplicates, ties, large IDs and skew (a third on one key)."""
    rng = random.Random(seed)
    return {
        "corpus_files": [
            (1, "omnibus", "comedy", START - timedelta(days=400)),
            (2, "twin", "tragedy", datetime(2024, 12, 31, 23, 59, tzinfo=timezone.utc)),
            (-3, "twin", "Tragedy", None),
            (5, "held out", "comedy", START),
            (2**40, "far", None, START),
            (8, "without lines", "masque", START),
        ],
        "corpus_lines": _generate_corpus_lines(rng),
        "documents": [
            (
                n,
                _generate_file_body(rng, 6) if n % 5 else None,
                rng.choice(["en", "de", None]),
            )
            for n in range(12)
        ],
        "inbox_files": _generate_inbox_files(rng),
        "stored_phrase_sizes": [
            ("", 0),
            ("The tide came in.", 3),
            ("old", None),
            ("😀", 1),
        ],
        "stored_word_counts": [
            ("the", 2**31 - 2),
            ("tide", None),
            ("", 4),
            ("old", 4),
            ("x", 0),
        ],
        "stored_word_sizes": [
            ("the", 3),
            ("tide", 9),
            ("lamp", None),
            ("😀", 2),
            ("\uff5e!", 2),
        ],
        "topic_records": _generate_topic_records(rng),
        "word_lists": [
            *[("stop", term) for term in ["THE", "the", None, " lamp", "tide"]],
            *[
                ("watch", term)
                for term in ["Lamp", "lamp", "tide", "old", "a b", "", None, "НОЧЬ"]
            ],
        ],
    }


def generate_line(rng: random.Random) -> str | None:
    if rng.random() < 0.35:
        return rng.choice(_EDGE_CASE_LINES)
    words = rng.choices(_WORDS, k=rng.randint(1, 6))
    return rng.choice(["\t", "", "("]) + "".join(
        w + rng.choice(_SEPARATORS) for w in words
    )


def _generate_corpus_lines(rng: random.Random) -> list[tuple]:
    # Sparse line numbers make even this small dataset span many blocks.
    file_specs = {
        1: (200, 2**9),
        2: (80, 1),
        -3: (80, 2**26),
        5: (80, 40),
        2**40: (80, 3),
        9: (80, 1),
    }
    rows = [
        (file_id, line_no, generate_line(rng))
        for file_id, (num_lines, gap) in file_specs.items()
        for line_no in rng.sample(range(-gap, 2 * num_lines * gap), num_lines)
    ]
    return [*rows, (10, 1, None), (11, 1, "...")]


def _generate_file_body(rng: random.Random, num_lines: int) -> str:
    line_endings = ["\n", "\r\n", "\r"]
    return "".join(
        f"{generate_line(rng) or ''}{rng.choice(line_endings)}"
        for _ in range(num_lines)
    )


def _generate_inbox_files(rng: random.Random) -> list[tuple]:
    names = [
        "a.txt",
        "b c.txt",
        "UP.TXT",
        "_x=1.txt",
        ".hid.txt",
        "p[1]*%20:é.txt",
        "plain.gz",
    ]
    paths = [
        (folder, name) for folder in ["drop_2", "drop_10", "_drop"] for name in names
    ]
    bodies = ["", "\ufeff", "\ufeff<A>\ntide", "\ufeff\ufeff\n\r", "<only>\n"]
    bodies += [_generate_file_body(rng, 8) for _ in paths[len(bodies) :]]
    rng.shuffle(bodies)
    rows = [
        (file_id, *path, START + timedelta(days=rng.randint(0, 1)), body)
        for file_id, (path, body) in enumerate(zip(paths, bodies), -2)
    ]
    return [*rows, (2**40, "hidden only", ".lock", START, "unseen")]


def _generate_topic_records(rng: random.Random) -> list[tuple]:
    rows = []
    partitions = [(DEFAULT_TOPIC, 0, 200), (DEFAULT_TOPIC, 1, 150), ("drafts", 0, 60)]
    for topic, partition, count in [*partitions, (DEFAULT_TOPIC, 7, 5)]:
        offset, arrival_time = 2**33 * partition, START
        for _ in range(count):
            offset += rng.choice([1, 1, 1, 2, 70, 5000, 2**27])
            arrival_time += timedelta(minutes=rng.choice([0, 0, 1, 10, 10, 11, 200]))
            event_time = arrival_time - timedelta(
                minutes=rng.choice([0] * 9 + [60, 61, 3000])
            )
            line = generate_line(rng)
            suffix = rng.choice([b""] * 12 + [b"\r", b"\nlamp", b"\xff", b"\xe2\x82"])
            value = None if line is None else line.encode() + suffix
            key = rng.choice([b"feed", b"feed", b"ann", b"\xfe", b"\xff", b"", None])
            timestamp_fields = (None, -1) if rng.random() < 0.05 else (event_time, 0)
            rows.append((offset, topic, partition, key, value, *timestamp_fields))
    return rows + rng.choices(rows, k=40)
