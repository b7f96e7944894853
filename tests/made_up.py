"""Synthetic input tables for tests. None of the users, songs or malformed lines are real."""

import itertools
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medley.defaults import RUN_AT
from medley.functions.times import DAY, HOUR
from medley.sources.schemas import TABLE_SCHEMAS

MINUTE = timedelta(minutes=1)
MICROSECOND = timedelta(microseconds=1)

# IDs that break code that parses, trims or case-folds them, or sorts them as UTF-16.
EDGE_CASE_IDS = [
    "7",
    "2_7",
    "007",
    "10",
    "9",
    "a b",
    "A",
    "a",
    "é",
    "ｚ",
    "𝄞",
    "x, 1)",
    "(",
    "[]",
]


class Event(NamedTuple):
    event_id: int
    request_id: int = 1
    user_id: int | None = 1
    experiment: str | None = "radio"
    source: str | None = "41"
    action: str | None = "view"
    item_id: str | None = "s1"
    candidate_id: str | None = "a"
    slot: int | None = 1
    play_seconds: int | None = None
    platform: str | None = None
    event_time: datetime | None = RUN_AT - 10 * DAY
    received_at: datetime = RUN_AT - 10 * DAY


def write_table(path: Path, table: str, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(directory: Path, **rows_by_table) -> str:
    assert set(rows_by_table) <= set(TABLE_SCHEMAS)
    for table in TABLE_SCHEMAS:
        write_table(directory / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(directory)


def make_minimal_tables() -> dict[str, list]:
    """Return tables for one product that blends two models 3:1, small enough to verify by hand."""
    scores = [
        (18, "s1", "a", 1.0),
        (19, "s1", "a", 0.5),
        (18, "s1", "b", 0.5),
        (19, "s1", "e", 1.5),
        (19, "s1", "c", 1.0),
        (18, "s1", "s1", 0.25),
        (18, "s1", "d", 0.25),
        (19, "s1", "d", -0.75),
        (18, "s2", "a", -1.0),
        (18, "s9", "a", 1.0),
    ]
    return {
        "model_registry": [
            (18, "colisten", "1", "1", "zset", "first_songid"),
            (19, "lyric_match", "1", "1", "zset", "second_songid"),
        ],
        "blend_products": [("related_songs", "song", "out_songid", "41", 2, 0)],
        "blend_weights": [
            ("related_songs", 0, 18, 3.0),
            ("related_songs", 1, 19, None),
        ],
        "catalog_lines": [("song", "s1"), ("song", "s2"), ("song", "s3")],
        "model_scores": [(*row, RUN_AT - 20 * DAY) for row in scores],
        "served_members": [
            ("out_s1", "z", 9.0, RUN_AT + 10 * DAY),
            ("out_s2", "z", 9.0, RUN_AT + 10 * DAY),
            ("out_s3", "z", 9.0, RUN_AT + 10 * DAY),
            ("out_s4", "z", 9.0, RUN_AT),
        ],
    }


def make_random_tables(seed: int) -> dict[str, list]:
    """Generate random low-cardinality tables with many ties, duplicates and boundary cases."""
    generator = _RandomTableGenerator(seed)
    return {
        **_edge_case_configuration(),
        "catalog_lines": generator.catalog_lines(),
        "model_scores": generator.model_scores(),
        "store_dump": generator.store_dump(),
        "served_members": generator.served_members(),
        "snapshot_lines": generator.snapshot_lines(),
        "feedback_log": generator.feedback_log(),
        "song_attributes": generator.song_attributes(),
        "user_tastes": generator.user_tastes(),
    }


def _edge_case_configuration() -> dict[str, list]:
    weights = {
        "related_songs": [(1, 2.0), (2, 2.0)],
        "second/try=100%": [(2, 3.0), (-3, None), (2, 0.5), (4, 1.0), (1, 0.0)],
        "bare": [(1, 1.0)],
        "007": [(4, 1.0), (5, 3.0)],
        "singers": [(6, None), (8, 1.0)],
        "people": [(9, 1.0)],
        "unregistered": [(1, 1.0), (99, 1.0)],
        "negative": [(1, 2.0), (2, -1.0)],
        "not a number": [(1, nan), (2, inf)],
        "retired": [(1, 1.0)],
    }
    arms = {
        "radio": [("related_songs", "1"), ("second/try=100%", "02"), ("bare", "0")],
        "twins": [("related_songs", "999999999"), ("related_songs", "999999999")],
        "mixed": [("007", "3"), ("singers", "4"), ("related_songs", "5")],
        "typo": [("related_songs", "50"), ("related_song", "50")],
        "words": [("related_songs", "５"), ("bare", "5\n"), ("007", None)],
    }
    return {
        "model_registry": [
            (1, "colisten", "1", "m", "zset", "one_songid"),
            (2, "lyric_match", None, "m", "zset", "one_2_songid"),
            (-3, "colisten", "2", None, None, "songid"),
            (4, "albums", "1", "44", "zset", "one_albumid"),
            (5, None, "1", None, "zset", "five_albumid"),
            (6, "singers", "1", None, "zset", "six_singerid"),
            (7, "notes", "1", None, "string", "one_songid"),
            (8, "silent", "1", None, "string", "six_singerid"),
            (9, "people", "1", None, "zset", "nine_userid"),
        ],
        "blend_products": [
            ("related_songs", "song", "rel_songid", "41", 2, 5),
            ("second/try=100%", "song", "rel_2_songid", "42", 1, 7),
            ("bare", "song", "songid", "42", None, -1),
            ("007", "album", "rel_albumid", "44", 2, 0),
            ("singers", "singer", "id_mix_id", "45", 9, 9),
            ("people", "user", "people_", None, 1, 10),
            ("unregistered", "song", "u_songid", None, 1, 11),
            ("negative", "song", "n_songid", "46", 2, 12),
            ("not a number", "song", "x_songid", "47", 2, 13),
            ("empty", "singer", "e_singerid", "48", 1, 14),
        ],
        "blend_weights": [
            (product, position, *entry)
            for product, entries in weights.items()
            for position, entry in enumerate(entries)
        ],
        "experiment_arms": [
            (name, 2 * position - 1, *arm)
            for name in arms
            for position, arm in enumerate(arms[name])
        ],
    }


class _RandomTableGenerator(random.Random):
    IDS = (*EDGE_CASE_IDS, *(f"s{n}" for n in range(12)))
    MANY_IDS = (*IDS, *(f"c{n}" for n in range(420)))
    KEYS = tuple(
        map("".join, itertools.product(("rel_", "rel_2_", "", "id_mix_", "old_"), IDS))
    )
    GENRES = ("pop", "Pop", "民谣", "")

    def one(self, *values):
        return self.choice(values)

    def or_null(self, value):
        return None if self.random() < 0.06 else value

    def some(self, values, fraction: float) -> list:
        return [value for value in dict.fromkeys(values) if self.random() < fraction]

    def score(self) -> float:
        return self.one(
            -0.5, -0.0, 0.0, 2**-14, 0.25, 0.25, 0.5, 0.5, 0.75, 1.0, 1.0, 300.0
        )

    def candidates(self, is_hot_key: bool) -> list[str]:
        if is_hot_key:
            return self.some(self.MANY_IDS, 0.9)
        return self.some(self.IDS, self.one(0.05, 0.15, 0.6))

    def catalog_lines(self) -> list:
        lines = [
            (
                entity_class,
                self.one(id_, id_, f" {id_}\t", " ", "", f"{id_}\N{NO-BREAK SPACE}"),
            )
            for entity_class in ("song", "song", "album", "singer", "user")
            for id_ in self.IDS
        ]
        return [
            ("song", "\N{ZERO WIDTH NO-BREAK SPACE}7"),
            ("song", "7"),
            ("song", "2_7"),
            *lines,
        ]

    def model_scores(self) -> list:
        rows = [
            (
                model_id,
                self.or_null(item),
                self.or_null(candidate),
                (
                    self.score()
                    if self.random() < 0.95
                    else self.one(None, nan, inf, -inf)
                ),
                RUN_AT
                - self.one(1, 2, 4, 5, 6, 9, 20) * DAY
                - self.one(0, 1) * MICROSECOND,
            )
            for model_id in (1, 1, 2, -3, 4, 5, 6, 9, 99)
            for item in ("7", *self.some([*self.IDS[1:], ""], 0.4))
            for candidate in self.candidates(item == "7")
        ]
        rows += [*self.sample(rows, 100), (8, "7", "9", nan, RUN_AT - DAY)]
        return self.sample(rows, len(rows))

    def store_dump(self) -> list:
        keys = map(
            "".join, itertools.product(("one_", "one_2_", "six_", "nine_"), self.IDS)
        )
        rows = []
        for key in self.some(keys, 0.8):
            if self.random() < 0.2:
                rows.append(
                    (key, "string", None, self.one("", " Padded\n", "长" * 9_000))
                )
            else:
                names = [id_.encode() for id_ in self.candidates(key.endswith("_7"))]
                members = [
                    (name, self.score()) for name in (*names, b"\xff7", b"\xed\xa0\x80")
                ]
                rows.append(
                    (key, "zset", [*members, (b"endless", self.one(inf, -inf))], None)
                )
        return rows

    def served_members(self) -> list:
        expiries = (
            None,
            RUN_AT,
            RUN_AT + MICROSECOND,
            RUN_AT + 7 * DAY,
            RUN_AT + 7 * DAY + MICROSECOND,
        )
        rows = []
        for key in dict.fromkeys(["rel_7", *self.some(self.KEYS, 0.8)]):
            key_expiry = self.choice(expiries)
            rows += [
                (
                    key,
                    id_,
                    abs(self.score()) + 0.25,
                    self.one(key_expiry, key_expiry, self.choice(expiries)),
                )
                for id_ in self.candidates(key == "rel_7")
            ]
        return rows

    def snapshot_lines(self) -> list:
        days = ("20250224", "20250301", "20250302", "20250328", "20250329", "20250330")
        invalid_scores = ("nan", "inf", "1e999", "2 ** 3", "1.", ".5", "+1", "٣")
        rows = []
        for line_no in self.sample(range(5_000), 500):
            key = self.choice(self.KEYS[:30])
            ids = self.candidates(key == "rel_7")
            pairs = [
                (id_, self.one(self.score(), self.score(), 3))
                for id_ in (*ids, *ids[:2])
            ]
            line = repr((key, self.sample(pairs, len(pairs))))
            edge_case_lines = (
                f" {line}\t",
                line[:-1],
                line + line,
                repr((key, [])),
                f"('{key}', [('9', {self.choice(invalid_scores)})])",
                repr((key, [(self.one("", "a\\b", "it's"), 1.0)])),
                "",
            )
            product = self.one(
                "related_songs", "related_songs", "second/try=100%", "007"
            )
            text = line if self.random() < 0.7 else self.choice(edge_case_lines)
            rows.append((line_no, product, self.choice(days), text))
        return rows

    def feedback_log(self) -> list:
        actions = (
            "request",
            "request",
            *["view"] * 5,
            *["click"] * 4,
            "purchase",
            "CLICK",
            None,
        )
        delays = (
            0 * MICROSECOND,
            0 * MICROSECOND,
            MINUTE,
            -MICROSECOND,
            2 * HOUR,
            2 * HOUR + MICROSECOND,
            3 * DAY,
        )
        event_ids = iter(self.sample(range(-5, 9_000), 5_000))
        rows = []
        for request_id in range(300):
            request_fields = (
                self.or_null(self.randint(-2, 14)),
                self.or_null(
                    self.one("radio", "radio", "twins", "mixed", "typo", "other")
                ),
                self.one("41", "41", "41", "42", "44", "45", "999", None),
            )
            item = self.choice(self.IDS)
            candidates = self.sample([*self.IDS, ""], 3)
            start = (
                RUN_AT
                - self.one(0, 1, 2, 7, 8, 9, 16) * DAY
                - self.one(0, 30, 60) * MINUTE
            )
            for _ in range(self.randint(1, 12)):
                event_time = (
                    start
                    + self.one(0, 0, 10, 30, 60) * MINUTE
                    + self.one(0, 0, 1) * MICROSECOND
                )
                details = (
                    item,
                    self.choice(candidates),
                    self.randint(-1, 4),
                    self.one(-5, 0, 30, 2**31 - 1),
                    self.one("car", "desktop"),
                    event_time,
                )
                row = (
                    next(event_ids),
                    request_id,
                    *request_fields,
                    self.choice(actions),
                )
                rows.append(
                    Event(
                        *row,
                        *map(self.or_null, details),
                        event_time + self.choice(delays),
                    )
                )
        rows += self.sample(rows, 150)
        return self.sample(rows, len(rows))

    def song_attributes(self) -> list:
        return [
            (
                song,
                *map(
                    self.or_null,
                    (*self.choices(self.IDS[:4], k=2), self.choice(self.GENRES)),
                ),
            )
            for song in self.some(self.MANY_IDS[:120], 0.9)
        ]

    def user_tastes(self) -> list:
        return [
            (*user_genre, self.one(None, nan, inf, -2.0, -1.0, 0.0, 0.5, 1.0))
            for user_genre in self.some(itertools.product(range(20), self.GENRES), 0.6)
        ]
