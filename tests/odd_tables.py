"""Generators for small synthetic input tables containing edge-case values.

Values are sampled from short lists so that ties, duplicates, shared edges and nulls are common.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placewords.sources.tables import SCHEMAS
from tests.helpers import march_timestamp

NAN, INF = float("nan"), float("inf")
DATASET_IDS = [-1, 2**40]
COORDINATES = [0, -0.0, 10, 12.5, 25, 30, 41.1, 41.2, 41.3, 41.4, 50, 58.6, 75, 90, 100]
INVALID_COORDINATES = [None, NAN, INF, -INF, -0.5, 100.001]
WORDS = [
    "lake",
    "Lake!",
    "ski",
    "wine",
    "a-b",
    "it's",
    "|",
    "7",
    "für",
    "THE",
    "雲",
    "x\ny",
    "",
]
URLS = [f"http://{name}.test/" for name in ("a", "A", "b", "c", "d", "e,f", "g")] + [
    "not a url"
]
READABLE_PAGES = ["<P>lake</P>ski &amp;amp;  wine", '<a title="1 > 0">3 < 4</a> lake']
PAGES = [None, "", "<p> </p>", *READABLE_PAGES * 5]
TIMESTAMPS = [
    march_timestamp(day) + timedelta(microseconds=offset)
    for day in (2, 3, 9, 16, 17, 30)
    for offset in (0, -1)
]


class EdgeCaseRowGenerator(random.Random):
    """Seeded generator of edge-case rows for every input table."""

    urls = URLS

    def one(self, *options):
        return self.choice(options)

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def when(self):
        return self.choice(TIMESTAMPS)

    def dataset(self) -> int:
        return self.choice(DATASET_IDS)

    def ids(self, count: int) -> list[int]:
        return self.sample([*range(-5, count), *range(2**33, 2**33 + count)], count)

    def position(self) -> tuple:
        if self.random() < 1 / 3:
            return 41.3, 58.6
        return tuple(
            self.choice(COORDINATES * 3 + INVALID_COORDINATES) for _ in range(2)
        )

    def text(self) -> str:
        return " ".join(self.choices(WORDS, k=self.one(0, 1, 3, 9)))

    def page(self) -> str | None:
        return self.choice(PAGES)

    def url_set(self) -> str:
        candidates = [*self.urls, "", f"\xa0{URLS[0]}\t", "never fetched"]
        entries = self.choices(candidates, k=self.one(0, 2, 5))
        return "{" + "|".join(entries) + self.one("}", "")

    def area(self) -> tuple:
        left, right = sorted(self.choices(COORDINATES, k=2))
        bottom, top = sorted(self.choices(COORDINATES, k=2))
        bounds = (left, top, right, bottom)
        return self.one(
            bounds, bounds, (25, 75, 50, 50), (41.1, 58.7, 41.4, 58.5), (50, 0, 0, 50)
        )

    def lines(self, make_line) -> list[tuple]:
        return [
            (i, self.one("a", "b"), n, make_line())
            for n, i in enumerate(self.ids(120), 1)
        ]

    def csv_line(self, payload: str) -> str:
        x, y = self.position()
        complete_lines = [
            f'{x},{y},"{payload}"',
            f" {x} ,{y}e0,{payload}",
            f'"{x}",{y},"""{payload}',
        ]
        return self.choice(complete_lines * 3 + ["", "x,y,text", f"{x},{y}"]).replace(
            "\n", ""
        )

    def result_line(self) -> str:
        region = ", ".join(map(str, self.area())) + self.one(",", ", a; ;b,c ; a", "")
        return self.one(region, region, "12.5", "", "inf")

    def topics(self) -> list | None:
        labels = [None, "lake", "ski", "old"]
        weights = [None, 0, 0.1, 0.2, 0.4]
        topic_ids = self.sample(range(4), self.one(0, 2, 4))
        return self.maybe(
            [(n, self.choice(labels), self.choice(weights)) for n in topic_ids]
        )

    def model(self) -> tuple:
        vocabulary = self.sample(
            ["lake", "ski", "wine", "|", "7", *"pqrstuvw"], self.one(0, 1, 13)
        )
        weights = [
            self.choices([None, NAN, 0, 0.1, 0.1, 0.3], k=self.one(2, 14))
            for _ in range(3)
        ]
        return vocabulary, list(
            zip(self.sample(range(9), self.one(0, 4, 4)), [*weights, None])
        )

    def arguments(self) -> tuple:
        return (
            self.one(1, 2, 2, 2, 0),
            *self.area(),
            self.one(12.5, 12.5, 25, 7, 500, 0, NAN),
        )

    def sighting(self, content: str) -> tuple:
        return (
            *self.position(),
            self.maybe(content),
            self.maybe(self.when()),
            self.when(),
        )

    def fetch(self) -> tuple:
        status = self.one(*[200] * 8, 404, None)
        content_type = self.one(*["text/html"] * 8, "Text/HTML", None)
        return self.choice(self.urls), self.when(), status, content_type, self.page()

    def saved_cell(self) -> tuple:
        bounds = self.one(self.area(), (25, 75, 37.5, 62.5), (37.5, 62.5, 50, 50))
        geometry = (*bounds, self.one(True, False), self.one(True, False))
        return (
            self.one(0, 1, 3),
            self.dataset(),
            self.one(2, 2, 0),
            *geometry,
            self.topics(),
        )

    def timing(self) -> tuple:
        return (
            self.one(1, 2),
            "step_size",
            self.maybe(self.randrange(9)),
            self.one(*INVALID_COORDINATES, 0, 60),
        )

    def tables(self) -> dict[str, list[tuple]]:
        run_ids = self.ids(30)
        url_rows = [(i, *self.sighting(self.url_set())) for i in self.ids(80)]
        cell_rows = [
            (i, self.one(*run_ids, 77), *self.saved_cell(), self.when())
            for i in self.ids(150)
        ]
        reuse_flags = [None, 0, 1, 1, -2]
        # Three single-cell runs, each with a matching request. The latest run has no saved cell.
        repeated_runs = [(-10 - n, -1, 2, 25, 75, 50, 50, 25 + n) for n in range(3)]
        cell_rows += [
            (-n, -n, 0, *self.saved_cell()[1:], self.when()) for n in (10, 11)
        ]
        return {
            "geo_documents": [
                (i, self.dataset(), *self.sighting(self.text())) for i in self.ids(300)
            ],
            "geo_urls": url_rows + self.choices(url_rows, k=40),
            "http_responses": [(i, *self.fetch()) for i in self.ids(24)],
            "area_requests": [
                (i, self.maybe(self.dataset()), *self.arguments(), reuse, self.when())
                for i, reuse in zip(self.ids(120), reuse_flags * 24)
            ]
            + [
                (*request, reuse, self.when())
                for reuse, request in enumerate(repeated_runs)
            ],
            "computed_regions": [
                (i, self.dataset(), *self.arguments(), self.when()) for i in run_ids
            ]
            + [
                (*run, march_timestamp(day)) for day, run in enumerate(repeated_runs, 2)
            ],
            "computed_cells": cell_rows + self.choices(cell_rows, k=40),
            "saved_models": [
                (i, self.dataset(), *self.area(), *self.model()) for i in self.ids(30)
            ],
            "corpus_lines": self.lines(lambda: self.csv_line(self.text())),
            "url_lines": self.lines(lambda: self.csv_line(self.url_set())),
            "store_lines": self.lines(self.result_line),
            "stop_words": [("the", "english"), ("the", "italian"), ("für", "german")],
            "run_timings": [self.timing() for _ in range(90)],
            "documents": [(i, self.maybe(self.text())) for i in self.ids(20)],
        }


class ThemedRowGenerator(EdgeCaseRowGenerator):
    """Generator of larger tables with the same edge cases and spatially clustered text themes."""

    urls = [*URLS, *(f"http://site{i}.test/" for i in range(600))]
    theme = 0

    def ids(self, count: int) -> list[int]:
        return super().ids(1500)

    def position(self) -> tuple:
        """Place about half of the rows at the hotspot for the last generated text's theme."""
        return self.one((15 * self.theme + 5, 80), super().position())

    def text(self) -> str:
        theme = self.theme = self.randrange(6)
        words = [
            f"theme{theme}word{self.randrange(15)}"
            for _ in range(self.one(0, 20, 20, 40))
        ]
        return " ".join([*words, self.choice(WORDS)])

    def page(self) -> str | None:
        return self.maybe(f"<p>{self.text()}</p>")


def write_tables(output_dir: Path, generator: EdgeCaseRowGenerator | None) -> str:
    """Write all input tables to `output_dir` as Parquet. They are empty if `generator` is None."""
    tables = generator.tables() if generator else {}
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
