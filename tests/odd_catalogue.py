"""A small catalogue of edge cases. All values, including the malformed ones, are synthetic test data."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from larder.schema import (
    BRONZE_SCHEMA,
    HEADER_ALIASES,
    NUTRIENTS,
    PRODUCT_COLUMNS,
    SILVER_SCHEMA,
)
from larder.sources import catalogue

HOT_CODE = "it's ${hot} \\"
CODES = [*map(str, range(10, 70)), "010", " 10", "0", "000", "10a", "9" * 25]
BARCODES = [
    "20000004",
    "20000005",
    "200000000004",
    "2000000000008",
    "02000000000008",
    "2000000000008\n",
]
MISSING = [None, "", " ", "N/A", " unknown ", "NA"]
NAMES = [
    *["Oat bar", " oat BAR ", "Crème", "CRÈME"],
    *['say "hi"', '"quoted"', "a\tb", "two\nlines", "back\\", "😀", "￮", "\t"],
]
BRANDS = [
    "Acme",
    "acme , Bolt",
    "Bolt,Éclair",
    "éclair",
    "Solo",
    ",",
    "X,Y,,X",
    "Y,Z",
    "none",
    " ",
]
CATEGORIES = ["A,B,C", "C, D", "D,E,F,G", "G,A", "B,B", ",H", "I", "a,B"]
LABELS = ["Bio", "Bio, Fair,Bio", "Fair", ",", "bio"]
COUNTRIES = ["North", "North,South", " North , North", "south", ","]
FOOD_GROUPS = ["Snacks", "Drinks", "snacks "]
GRADES = ["a", "B", "c", "d", "E", " a", "not-applicable", "North"]
INGREDIENTS = [
    "oat",
    "oat milk",
    "oat-flake",
    "salt",
    "sugar",
    "égg",
    "fig",
    "nut",
    "rye",
    "soy",
    "tea",
    "yam",
    "zest",
]
EDGE_CASE_TAGS = [
    *["", " ", "en:", "en: oat", " fr:sel "],
    *["en:fr:oat", "en:en:oat", "EN:oat", "en-gb:oat", "abc:x", "oat", "en:\t"],
]
EDGE_CASE_TIMESTAMPS = [
    "0",
    "-5",
    "999",
    "+1000",
    " 1000.9\t",
    "1000.",
    ".5",
    "1e3",
    "9" * 20,
    "2021-06-14",
    "soon",
    "١٢",
]
EDGE_CASE_AMOUNTS = [
    *[
        "0",
        "-0",
        "100",
        "900",
        "100.01",
        "-1",
        "+3",
        ".5",
        "7.",
        "1e1",
        "1E400",
        " 4\n",
        "2.5e-05",
    ],
    *[
        "NaN",
        "nan",
        "-NaN",
        "inf",
        "-Infinity",
        "12,5",
        "3 g",
        "3f",
        "1d",
        "0x1p3",
        ".",
        "e5",
        "1_0",
    ],
]
SIZES = [
    "30g",
    "1,5 L",
    "6 x 33cl",
    "1 cup (240 ml)",
    "0 g",
    "1,000 g",
    "1/2 l",
    "2 large",
    "5 MG",
    "NA",
    None,
]
# Load times on both sides of a UTC month boundary.
LOAD_TIMES = [
    datetime(2025, 2, 1, tzinfo=UTC) + offset
    for offset in (timedelta(microseconds=-1), timedelta(), timedelta(days=8))
]
FEBRUARY_START_EPOCH = int(LOAD_TIMES[1].timestamp())
DUMP_COLUMNS = [
    *PRODUCT_COLUMNS[:2],
    "last_modified_by",
    *PRODUCT_COLUMNS[2:],
    "vitamin-b1.2_100g",
    "never`filled",
]


def write_catalogue(output_dir: Path, n_rows: int) -> str:
    """Write all five tables and return the directory. The three product tables have about ``n_rows`` rows each."""
    rng = random.Random(7)
    bronze = [
        {**_make_raw_row(rng, 40), "ingest_at_t": rng.choice(LOAD_TIMES)}
        for _ in range(n_rows)
    ]
    dump = [_make_raw_row(rng, 60) for _ in range(n_rows)]
    boundary_timestamps = ["253402300799", "253402300800", str(2**63 - 1)]
    dump += [
        {**row, "last_modified_t": timestamp}
        for row, timestamp in zip(dump, boundary_timestamps)
    ]
    dump += [{**row, "code": code} for row, code in zip(dump, BARCODES)]
    dump = [
        {**row, "quantity": SIZES[n % 7], "serving_size": SIZES[n % len(SIZES)]}
        for n, row in enumerate(dump)
    ]
    silver = [_make_silver_row(rng) for _ in range(n_rows)]
    files = [
        _make_file_row(rng, file_id, text)
        for file_id, text in enumerate(_make_file_contents(rng) if n_rows else [], -1)
    ]
    offsets = [timedelta(microseconds=offset) for offset in (-1, 0, 1)]
    cache_entries = [
        {
            "file_id": row["file_id"] + 8,
            "cached_at": row["modified_at"] + rng.choice(offsets),
        }
        for row in files
    ]
    timestamp_type = pa.timestamp("us", "UTC")
    file_columns = {
        "file_id": pa.int64(),
        "dump_date": pa.date32(),
        "file_name": pa.string(),
        "modified_at": timestamp_type,
    }
    dump_columns = [*DUMP_COLUMNS, "quantity", "serving_size"]
    tables = {
        catalogue.BRONZE: (bronze + bronze[:40], to_arrow_schema(BRONZE_SCHEMA)),
        catalogue.DUMP: (
            dump + dump[:40],
            pa.schema(dict.fromkeys(dump_columns, pa.string())),
        ),
        catalogue.SILVER: (silver + silver[:40], to_arrow_schema(SILVER_SCHEMA)),
        catalogue.DUMP_FILES: (
            files,
            pa.schema({**file_columns, "file_text": pa.string()}),
        ),
        catalogue.CACHE_ENTRIES: (
            cache_entries,
            pa.schema({"file_id": pa.int64(), "cached_at": timestamp_type}),
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, schema), catalogue.table_path(output_dir, name)
        )
    return str(output_dir)


def encode_record(fields: list[str | None]) -> str:
    """Encode one record in the dump's TSV format, quoting fields only when necessary."""

    def encode_field(text: str) -> str:
        needs_quotes = text.startswith('"') or "\t" in text or "\n" in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return "\t".join(encode_field(field or "") for field in fields)


def _random_code(rng: random.Random) -> str:
    return HOT_CODE if rng.random() < 1 / 3 else rng.choice(CODES)


def _random_timestamp(rng: random.Random, n_slots: int) -> int:
    """Return a random epoch timestamp, with frequent ties and gaps just under, at and just over 30 minutes."""
    return (
        FEBRUARY_START_EPOCH + 1800 * rng.randrange(-3, n_slots) + rng.choice([0, 0, 1])
    )


def _make_raw_row(rng: random.Random, n_slots: int) -> dict:
    def maybe_corrupt(
        value: str, edge_cases: list[str] = MISSING, rate: float = 0.1
    ) -> str | None:
        return rng.choice(edge_cases + MISSING) if rng.random() < rate else value

    identity = {
        "code": maybe_corrupt(_random_code(rng)),
        "product_name": maybe_corrupt(rng.choice(NAMES)),
    }
    if rng.random() < 0.04:
        return identity
    base_row = {
        **identity,
        "last_modified_t": maybe_corrupt(
            str(_random_timestamp(rng, n_slots)), EDGE_CASE_TIMESTAMPS, 0.2
        ),
    }
    if rng.random() < 0.2:
        return {**base_row, "product_name": NAMES[0]}
    tags = [
        maybe_corrupt(f"en:{name}", EDGE_CASE_TAGS * 3) or ""
        for name in rng.choices(INGREDIENTS, k=rng.randint(1, 5))
    ]
    return {
        **base_row,
        "last_modified_by": maybe_corrupt(rng.choice(["bot", "bot", "Bot", "ann"])),
        "brands": maybe_corrupt(rng.choice(BRANDS)),
        "categories_en": maybe_corrupt(rng.choice(CATEGORIES)),
        "labels_en": maybe_corrupt(rng.choice(LABELS), rate=0.5),
        "countries_en": maybe_corrupt(rng.choice(COUNTRIES)),
        "nutriscore_grade": maybe_corrupt(rng.choice(GRADES)),
        "ingredients_tags": maybe_corrupt(",".join(tags), [",", ",,", "en:"]),
        "food_groups_en": maybe_corrupt(rng.choice(FOOD_GROUPS)),
        "vitamin-b1.2_100g": maybe_corrupt("0.1", rate=0.7),
        **{
            name: maybe_corrupt(str(rng.randrange(400) / 10), EDGE_CASE_AMOUNTS, 0.15)
            for name in NUTRIENTS
        },
    }


def _make_silver_row(rng: random.Random) -> dict:
    def maybe_null(value: object, rate: float = 0.15) -> object:
        return None if rng.random() < rate else value

    code = _random_code(rng) if rng.random() < 0.8 else str(rng.randrange(100, 300))
    tags = rng.sample(INGREDIENTS, rng.randint(0, 11)) + rng.choice(
        [[], [], [""], [None], ["oat", "oat"]]
    )
    return {
        "code": code,
        "last_modified_t": _random_timestamp(rng, 70),
        "product_name": rng.choice(NAMES) + rng.choice(["", *[code] * 9]),
        "brands": maybe_null(rng.choice(BRANDS)),
        "labels_en": maybe_null(rng.choice(LABELS)),
        "countries_en": maybe_null(rng.choice(COUNTRIES)),
        "food_groups_en": maybe_null(rng.choice(FOOD_GROUPS)),
        "categories_en": maybe_null(rng.choice(CATEGORIES)),
        "nutriscore_grade": maybe_null(rng.choice("abcde")),
        "ingredients_tags": maybe_null(tags),
        **{
            name: maybe_null(
                rng.choice([0.0, 100.0, *[rng.randrange(200) / 10] * 9]), 0.05
            )
            for name in NUTRIENTS
        },
    }


def _make_file_contents(rng: random.Random) -> list[str]:
    def make_file_text(columns: list[str], n_slots: int = 40) -> str:
        records = [
            [_make_raw_row(rng, n_slots).get(name) for name in columns]
            for _ in range(25)
        ]
        header = [HEADER_ALIASES.get(name, name) for name in columns]
        edge_cases = [
            records[0][:3],
            [*records[1], "surplus", None],
            [None] * len(columns),
            [" "],
            ["#5", 'in"side'],
        ]
        return "\n".join(
            map(encode_record, [header, *records, [], *edge_cases, records[2]])
        )

    default_columns = list(PRODUCT_COLUMNS)
    return [
        "",
        "\n\n",
        make_file_text(default_columns).split("\n")[0],
        make_file_text([name for name in default_columns if name != "sugars_100g"]),
        make_file_text(['note\n"on"\ttwo lines', *default_columns]) + "\n",
        "\n" + make_file_text(default_columns) + '\n""\n',
        *(
            make_file_text(
                rng.sample(DUMP_COLUMNS, len(DUMP_COLUMNS)), 20 + 10 * (n % 2)
            )
            + "\n\n"
            for n in range(6)
        ),
    ]


def _make_file_row(rng: random.Random, file_id: int, text: str) -> dict:
    return {
        "file_id": file_id,
        "dump_date": date(2025, 2, 2 - file_id % 2),
        "file_name": rng.choice(["same.tsv", "../odd name*.tsv"]),
        "modified_at": LOAD_TIMES[0],
        "file_text": text,
    }
