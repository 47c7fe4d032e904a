"""Synthetic test data with a high rate of edge cases.

Covers nulls at every level, missing-value markers, invalid values, duplicate IDs, ties, boundary
values, and text that breaks naive CSV handling. The data is skewed: a third of the rows belong to
one installation, and many are duplicates of one document.
"""

import json
import math
import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

from tests.documents import NOON, make_files_table, write_tables

MISSING_VALUES = [None, "", "None", "none"]
EDGE_CASE_TEXTS = [
    "NONE",
    " None",
    "null",
    ' a, "b" ',
    "back\\slash\\",
    '\\"',
    '"',
    "two\nlines",
    "dos\r\nline",
    "mac\rline",
    "#comment",
    " ",
    "\t",
    "瓦 🌱",
    "ﬀ",
]
INVALID_NUMBERS = [
    "NaN",
    "Infinity",
    "steep",
    "6/12",
    "12,5",
    "1e999",
    "0x1p3",
    "5d",
    "1_0",
    "7\n",
    "٣",
]
NUMBERS = [
    "0",
    "-5",
    " 12.5 ",
    "+4",
    "3.2e+01",
    "30",
    "30.0",
    "45",
    "90",
    "12",
    ".5",
    "7.",
]
AZIMUTHS = ["22.5", "337.5", "-22.5", "-10", "270", "360", "725", "67.5", "202.49"]
DATES = [
    "2024-01-31T23:30:00-05:00",
    "2024-02-01T04:30:00Z",
    "2024-02-01T05:00:00Z",
    "2024-02-01T05:30:00.000001Z",
    "2024-03-01T02:00:00+05:30",
    "2024-11-04T12:00:00Z",
    "1969-12-31T23:59:59.5Z",
]
INVALID_DATES = [
    "2023-02-29T00:00:00Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T00:00:00",
    "2024-01-01 00:00:00Z",
    "2024-01-01T00:00:00.1234567Z",
    "1718000000",
]
MALFORMED_FILES = [
    "",
    " ",
    "[]",
    "null",
    "7",
    "<html>",
    "{'id': 1}",
    '{"id": "cut',
    "{} {}",
    "{}x",
]


class EdgeCaseGenerator:
    """Generates edge-case documents from a seeded random number generator."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def document(self) -> dict:
        choice = self.random.choice
        rand = self.random.random
        offset_minutes = self.random.randrange(200_000 if rand() < 0.5 else 900)
        saved_at = (NOON - timedelta(minutes=offset_minutes)).strftime(
            "%Y-%m-%dT%H:%M:%SZ"
        )
        site_model = {
            "buildings": self._some(self._building, 2),
            "obstructions": self._some(self._obstruction, 4),
        }
        return {
            "id": self._text(f"d{self.random.randrange(70)}"),
            "installationId": (
                "hot" if rand() < 1 / 3 else self._text(f"i{choice(range(120))}")
            ),
            "dateCreated": choice(
                [
                    saved_at,
                    saved_at,
                    saved_at,
                    choice(DATES),
                    choice(INVALID_DATES + MISSING_VALUES),
                ]
            ),
            "version": choice(
                ["v1", "v2", "v3"] * 9 + ["v4", "v4", "V1", "v2 ", "None", None]
            ),
            "externalSiteModelSourceId": self._text(f"i{choice(range(260))}"),
            "siteModel": self._maybe(site_model),
        }

    def file(self) -> str:
        indent = self.random.choice([None, 2])
        return json.dumps(
            self._as_sent(self.document()), indent=indent, ensure_ascii=not indent
        )

    def _as_sent(self, value: object) -> object:
        """Return the value with random inconsistencies like those in upstream JSON."""
        choice = self.random.choice
        rand = self.random.random
        if isinstance(value, list):
            return [self._as_sent(item) for item in value]
        if isinstance(value, float) and not math.isfinite(value):
            return None
        if (
            isinstance(value, str)
            and value.isascii()
            and value.isdigit()
            and rand() < 0.7
        ):
            return int(value)
        if not isinstance(value, dict):
            return value
        fields = [
            (k, self._as_sent(v))
            for k, v in value.items()
            if v is not None or rand() < 0.5
        ]
        fields = [
            (
                key,
                (
                    "None"
                    if isinstance(child, (list, dict, bool)) and rand() < 0.02
                    else child
                ),
            )
            for key, child in fields
        ]
        if rand() < 0.1:
            extra = choice(
                [1.5, "low", True, [1, [2]], {"by": {"team": "x"}, "none": {}}]
            )
            fields.append(
                (choice(["extra", "ID", "a.b", "centroid_x", "obstructionid"]), extra)
            )
        self.random.shuffle(fields)
        return dict(fields)

    def _maybe(self, value: object) -> object:
        return None if self.random.random() < 0.04 else value

    def _some(self, make_item: Callable[[], dict], max_count: int) -> list | None:
        count = self.random.randint(1, max_count) if self.random.random() < 0.9 else 0
        return self._maybe([self._maybe(make_item()) for _ in range(count)])

    def _text(self, *typical: str) -> str | None:
        choices = self.random.choices(
            [typical, MISSING_VALUES, EDGE_CASE_TEXTS], [16, 2, 1]
        )[0]
        return self.random.choice(choices)

    def _measure(self, typical_max: int, edge_cases: list[str] = NUMBERS) -> str | None:
        typical = [f"{self.random.uniform(0, typical_max):.2f}"]
        outliers = [f"{typical_max * 2 ** self.random.randrange(9)}"]
        choices = self.random.choices(
            [typical, edge_cases, MISSING_VALUES + INVALID_NUMBERS, outliers],
            [24, 12, 4, 1],
        )[0]
        return self.random.choice(choices)

    def _point(self, x: float | None = None, y: float | None = None) -> dict | None:
        x = self.random.randrange(7) * 2.5 if x is None else x
        y = self.random.randrange(3) * 2.5 if y is None else y
        if self.random.random() < 0.03:
            return self.random.choice(
                [None, *({"x": x, "y": v} for v in (None, math.nan, math.inf))]
            )
        return {"x": x or self.random.choice([0.0, -0.0]), "y": y}

    def _ring(self, size: float) -> dict:
        x = self.random.randrange(3) * 5.0
        y = self.random.randrange(2) * 5.0
        corners = [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]
        order = self.random.choice(
            ["0123"] * 4 + ["3210", "012", "0213", "00123", "010", "01", ""]
        )
        edges = [
            {"id": self._text("e" + n), "start": self._point(*corners[int(n)])}
            for n in order
        ]
        return {
            "edges": self._maybe(
                [None if self.random.random() < 0.01 else e for e in edges]
            )
        }

    def _polygon(self) -> dict | None:
        def make_interior_ring() -> dict:
            return {
                "windingDirection": self._text("Clockwise", "CounterClockwise"),
                **self._ring(2),
            }

        exterior = self._maybe(self._ring(5))
        return self._maybe(
            {
                "exteriorRing": exterior,
                "interiorRings": self._some(make_interior_ring, 2),
            }
        )

    def _penetration(self) -> dict:
        return {
            "id": self._text("n1", "n2", "n3", "n4"),
            "obstructionId": self._text("o1", "o2", "o9"),
            "ring": self._maybe(self._ring(4)),
        }

    def _plane(self) -> dict:
        return {
            "id": self._text("p1", "p2", "p3", "p4", "5"),
            "roofMaterialType": self._text("Shingle", "Shingle", "Metal", "shingle"),
            "area": self._measure(400),
            "pitchAngle": self._measure(60),
            "azimuthAngle": self._measure(360, AZIMUTHS + NUMBERS),
            "solarAccess": self._measure(1),
            "centroid": self._point(),
            "azimuthVector": self._point(),
            "coordinateSystem": self._maybe({"origin": self._point()}),
            "polygon": self._polygon(),
            "penetrations": self._some(self._penetration, 2),
        }

    def _building(self) -> dict:
        return {
            "isPrimaryBuilding": self.random.choice([True, True, False, None]),
            "totalRoofArea": self._measure(900),
            "polygon": self._polygon(),
            "mountingPlanes": self._some(self._plane, 4),
        }

    def _obstruction(self) -> dict:
        return {
            "id": self._text("o1", "o2", "o3"),
            "shapeType": self._text("Ring", "Circle"),
            "featureName": self._text("Rectangle", "DWV-Plastic", "Flue"),
            "radius": self._measure(12),
            "center": self._point(),
            "ring": self._maybe(self._ring(5)),
        }


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write the archive, feed and input file tables, and return the folder's path."""
    generator = EdgeCaseGenerator(seed)
    sample = generator.random.sample

    def pick_arrival_time() -> object:
        return NOON + timedelta(days=generator.random.choice([0, 0, 1, 30, 31]))

    documents = [generator.document() for _ in range(200)]
    documents += [documents[0]] * 30 + sample(documents, 10)
    keys = sample(range(-20, 1000), len(documents))
    archive = [
        {**row, "doc_key": key, "received_at": pick_arrival_time()}
        for row, key in zip(documents, keys)
    ]

    feed = [
        {**generator.document(), "delivery_id": n, "received_at": pick_arrival_time()}
        for n in range(150)
    ]
    feed += sample(feed, 15) + [feed[0]] * 20

    texts = [generator.file() for _ in range(100)]
    contents = {
        f"site {n}.json": text
        for n, text in enumerate(texts + texts[:3] + MALFORMED_FILES)
    }
    files = make_files_table(contents, {name: pick_arrival_time() for name in contents})
    return write_tables(folder, archive, sample(feed, len(feed)), files)
