"""Build copies of the sample tables with edge-case rows and skewed keys added.

All claims, tweets, posts and files here are synthetic test data, including the malformed ones.
"""

import math
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from assayer.plans.fraud.claims import NUMERIC_FEATURES
from tests.pictures import bmp, make_random_pixels, png

Rows = list[dict]

FIRST_EDGE_CASE_ID = 9_000_000
FIXED_TIMESTAMP = datetime(2021, 4, 1, 12, 0, 0, 123456)

EDGE_CASE_CLAIMS = [
    {
        "claim_amount": "12,5",
        "claim_date_occured": 20170229,
        "claim_time_occured": 2400,
    },
    {
        "claim_amount": "7\n",
        "claim_date_registered": 1170101,
        "policy_coverage_type": "",
    },
    {
        "claim_amount": "1.234,56",
        "policy_coverage_type": "#1?٣😀0",
        "claim_postal_code": 7,
    },
    {"claim_amount": "9" * 17, "claim_cause": "", "policy_holder_id": "", "fraud": "N"},
    {
        "claim_amount": "0,00",
        "claim_vehicle_brand": ' "Zé";\\,\r\n',
        "claim_cause": "a.b`c=d",
    },
    {"fraud": " Y", "claim_vehicle_brand": "😀", "claim_alcohol": "p"},
    {"fraud": "N", "claim_vehicle_brand": "ﬁ", "claim_vehicle_load": math.inf},
    dict.fromkeys(NUMERIC_FEATURES, math.nan) | {"claim_vehicle_power": -math.inf},
]

EDGE_CASE_TEXTS = [
    "It's #RAIN19, don't!",
    "it's Ann's, can't; the boss's's' I'm we'll've she'd'd n't 's",
    "   ",
    "",
    "None",
    None,
    '"quoted", \\ back\\"slash\r\nand\rbreaks\n',
    "İSTANBUL Kelvin ſtraße 東京 🙂",
    "x" * 101 + " " + "y" * 100,
]


def _append_variants(rows: Rows, overrides: Rows, key: str) -> Rows:
    return rows + [
        rows[0] | override | {key: FIRST_EDGE_CASE_ID + i}
        for i, override in enumerate(overrides)
    ]


def _add_skew(rows: Rows, **values) -> Rows:
    """Return the rows with the given column values applied to every third row."""
    return [row | values if i % 3 == 1 else row for i, row in enumerate(rows)]


def _build_claims(rows: Rows) -> Rows:
    overrides = [{"fraud": "Y"} | override for override in EDGE_CASE_CLAIMS]
    null_rows = [dict.fromkeys(rows[0]), dict.fromkeys(rows[0]) | {"fraud": "N"}]
    return _append_variants(
        _add_skew(rows, policy_holder_id="FLEET"), overrides + null_rows, "claim_id"
    )


def _build_tweets(rows: Rows) -> Rows:
    long_text = " ".join(row["tweet_text"] or "" for row in rows[:5]) * 9
    overrides = [
        {"tweet_text": text, "label": label}
        for text in [*EDGE_CASE_TEXTS, long_text]
        for label in ("#energy", "#transit", None)
    ]
    hot_key_overrides = [{"label": row["label"]} for row in rows[: len(rows) // 2]]
    return _append_variants(
        rows, [*overrides, {"tweet_id": "None"}, *hot_key_overrides], "row_no"
    )


def _build_recipes(rows: Rows) -> Rows:
    tag_columns = [name for name in rows[0] if name.startswith("tag_")]
    overrides = [
        {
            "photo_id": "all",
            "hashtags": "#Crème #creme #crèmes  ##creme creme # #ÉÉÉÉÉ #ééééé",
        }
        | dict.fromkeys(tag_columns, 1),
        {"photo_id": "", "caption": "", "hashtags": f"#{'ab' * 30} #{'ab' * 27}c"},
        {"photo_id": "stray", "caption": 'a;"b"\n\r\n'} | dict.fromkeys(tag_columns, 2),
        {"photo_id": "cut"},
        dict.fromkeys(rows[0]),
    ]
    return (
        rows
        + [rows[0] | override for override in overrides]
        + [rows[1]] * (len(rows) // 2)
    )


def _build_photo_files(rows: Rows) -> Rows:
    files = {
        "all.png": png(make_random_pixels(40, 21)),
        "stray.png": bmp(make_random_pixels(40, 21)),
        ".png": png(make_random_pixels(1, 1, 1)),
        "cut.png": png(make_random_pixels(9, 9))[:-5],
        "no dot png": png(make_random_pixels(5, 50, 4)),
        "two.dots.JPG": bmp(make_random_pixels(3, 3), top_down=True),
        "ends.": png(make_random_pixels(2, 2)),
        "junk.bmp": b"BM not a picture",
    }
    return rows + [
        {"file_name": n, "modified_at": FIXED_TIMESTAMP, "content": c}
        for n, c in files.items()
    ]


def _build_graph_nodes(rows: Rows) -> Rows:
    video = {
        "kind": "VIDEO",
        "upload_date": date(2019, 1, 1),
        "is_known_misleading": True,
    }
    overrides = [
        {},
        {"title": None},
        {"upload_date": date(2018, 12, 31)},
        {"kind": "video"},
    ]
    return _append_variants(
        rows, [video | override for override in overrides], "node_id"
    )


def _build_graph_edges(rows: Rows) -> Rows:
    hub_edges = [row | {"src": FIRST_EDGE_CASE_ID} for row in rows[: len(rows) // 2]]
    id_offsets = [(1, 1), (1, 1), (2, 0), (3, 0), (0, 99)]
    edges = [
        {
            "src": FIRST_EDGE_CASE_ID + a,
            "dst": FIRST_EDGE_CASE_ID + b,
            "rel": "RECOMMENDS",
        }
        for a, b in id_offsets
    ]
    return rows + hub_edges + edges


def _build_run_records(rows: Rows) -> Rows:
    pairs = [
        ("a", 1.0),
        ("a", 2.5),
        (None, 3.0),
        ("b", None),
        ("b", math.inf),
        ("é", -0.0),
    ]
    entries = [{"name": name, "value": value} for name, value in pairs]
    late_run = {"finished_at": FIXED_TIMESTAMP, "study": "odd"}
    overrides = [
        late_run | {"metrics": entries, "importances": entries},
        late_run | {"metrics": None, "importances": [], "best_params": None},
        late_run | {"finished_at": FIXED_TIMESTAMP.replace(microsecond=123455)},
        *[
            {"metrics": row["metrics"], "importances": row["importances"]}
            for row in rows[:300]
        ],
    ]
    rows = _append_variants(rows, overrides, "run_id")
    return rows + rows[-5:]


BUILDERS = {
    "claims": _build_claims,
    "new_claims": _build_claims,
    "tweets": _build_tweets,
    "recipes": _build_recipes,
    "photo_files": _build_photo_files,
    "graph_nodes": _build_graph_nodes,
    "graph_edges": _build_graph_edges,
    "run_records": _build_run_records,
}
FIXED_TABLES = (
    "lexicon",
    "word_vectors",
    "tag_groups",
    "saved_models",
    "backbone_layers",
    "transformer_layers",
)


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the sample tables from ``source_dir`` to ``target_dir``, adding edge-case rows."""
    for name in (*BUILDERS, *FIXED_TABLES):
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in BUILDERS:
            table = pa.Table.from_pylist(
                BUILDERS[name](table.to_pylist()), table.schema
            )
        pq.write_table(table, target_dir / f"{name}.parquet")


def variant(source_dir: str, target_dir: Path, **transforms) -> str:
    """Copy a data directory, applying transforms by table name, and return the new path."""
    target_dir.mkdir(parents=True)
    for path in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            transforms.get(path.stem, lambda x: x)(table), target_dir / path.name
        )
    return str(target_dir)


def reverse_rows(table: pa.Table) -> pa.Table:
    """Return the table with its rows in reverse order."""
    return table.take(list(reversed(range(len(table)))))
