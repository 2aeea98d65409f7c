"""Copies of the test tables with edge-case values and skew: one hot key holds a third of the rows."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# All values below, including the malformed JSON, are synthetic test data.
_LOCATION_EDGE_CASES = [
    None,
    "",
    " ",
    "inconnu",
    " l'ÎLE-verte ",
    "Bonjour Centre",
    "a.b`c",
    "\U0001f3e0",
    "Ａ",
]
_LISTING_EDGE_CASES = {
    "prix": [None, math.nan, 0.0, -1.0, 0.01, 1000.0, 1e8, 1e12],
    "surface_m2": [None, math.nan, math.inf, -math.inf, -1.0, -5.0, 0.0, 5.0, 10000.0],
    "nb_chambres": [None, -1, 0, 40],
    "nb_salles_bain": [None, -1, -2],
    "ville": _LOCATION_EDGE_CASES,
    "quartier": _LOCATION_EDGE_CASES,
    "region": _LOCATION_EDGE_CASES,
    "type_bien": [None, "", "　", " VILLA\n", "ENTREPÔT", "entrepot"],
    "date_annonce": [
        "2024-02-29 23:59:59",
        "2023-02-29 10:00:00",
        "2024-1-05 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:00\n",
    ],
}
_JSON_EDGE_CASES = [
    "",
    "null",
    "[]",
    '[{"a": 1}]',
    '"text"',
    "{} {}",
    '{"a": 1} x',
    "{'a': 1}",
    '{"a": 1',
    "{}",
]
_BASE_JSON_FIELDS = '"ville": "x", "type_bien": "y"'

EDGE_CASE_VALUES = {
    "listings": _LISTING_EDGE_CASES,
    "recent_listings": {**_LISTING_EDGE_CASES, "scraped_at": [None]},
    "valuation_requests": {
        **{
            name: _LISTING_EDGE_CASES[name]
            for name in ("surface_m2", "nb_chambres", "ville", "quartier", "type_bien")
        },
        "extra_fields": [[None], ["b", "a", "b", None], ["ville"], [""]],
    },
    "request_batches": {
        "body": [
            *_JSON_EDGE_CASES,
            '{"properties": {}}',
            '{"properties": [null]}',
            '{"properties": [{}]}',
            f'{{"properties": [{{"surface_m2": true, {_BASE_JSON_FIELDS}, "etage": 1e1, "age_bien": "2.0"}}]}}',
            f'{{"properties": [{{"surface_m2": "1e2", {_BASE_JSON_FIELDS}, "etage": NaN, "nb_chambres": 4294967297}}]}}',
            f'{{"properties": [{{"surface_m2": 1e4, {_BASE_JSON_FIELDS}, "quartier": null, "etage": -0.0}}], "x": NaN}}',
        ]
    },
    "price_model": {"spread": [0.0]},
    "price_predictions": {
        "prediction": [None, math.nan, math.inf, -5.0, 0.0, 1000.5, 1001.5],
        "prix": [None, -math.inf, 0.0, -7.0],
    },
    "type_predictions": {
        "type_bien": _LISTING_EDGE_CASES["type_bien"],
        "predicted": ["Villa", "château"],
        "scores": [
            None,
            [],
            [
                None,
                {"label": None, "probability": 0.5},
                {"label": "grange", "probability": None},
            ],
            [
                {"label": "villa", "probability": value}
                for value in (0.2, math.nan, 0.7, math.inf)
            ],
        ],
    },
    "feature_groups": {"description": [None], "version": [None]},
    "feature_writes": {"description": [None, ""]},
    "feature_values": {
        "group_name": ["", "a/b=c"],
        "features": [
            *_JSON_EDGE_CASES,
            '{"surface_m2": "80", "prix": true, "ville": 7, "piscine": 1, "nb_chambres": [2]}',
            '{"surface_m2": 1e2, "prix": -Infinity, "ville": "NaN", "Quartier": "x", "garage": "true"}',
        ],
    },
    "training_runs": {
        "results": [
            *_JSON_EDGE_CASES,
            '{"regression": {"R2": 1, "MAE": 0}, "classification": false, "baselines_reg": {"a": {"R2": 1}, "b": 3}}',
            '{"regression": {"r2": 0.1}, "classification": {"F1": 0, "Accuracy": NaN}, "baselines_clf": [{"F1": 0}]}',
        ]
    },
    "drift_reports": {
        "body": [
            *_JSON_EDGE_CASES[:4],
            '{"recommendation": 1, "dataset_psi": "0.3",'
            ' "features": [1, {}, {"statistic": 2}, {"feature": 5, "statistic": 2}]}',
        ]
    },
}

HOT_KEYS = {
    "listings": {"ville": "Centreville"},
    "recent_listings": {"ville": "Centreville"},
    "price_predictions": {"listing_id": 10_000_000, "model_version": "p1"},
    "type_predictions": {"model_version": "t1"},
    "feature_values": {"entity_id": 10_000_000},
    "training_runs": {"experiment": "busy"},
    "drift_reports": {"folder": "reports/busy"},
}

# Tables that may contain any number of exact duplicate rows.
TABLES_WITH_DUPLICATES = (
    "listings",
    "recent_listings",
    "valuation_requests",
    "request_batches",
    "price_predictions",
    "type_predictions",
)


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Inject skew, edge cases and duplicates, then write each table as three Parquet files of shuffled rows."""
    rng = random.Random(7)
    for name, edge_cases in EDGE_CASE_VALUES.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        for row in rng.sample(rows, len(rows) // 3):
            row.update(HOT_KEYS.get(name, {}))
        for column, values in edge_cases.items():
            injected_values = values * max(1, len(rows) // (8 * len(values)))
            for row, value in zip(
                rng.sample(rows, len(injected_values)), injected_values, strict=True
            ):
                row[column] = value
        if name in TABLES_WITH_DUPLICATES:
            rows = list({row[table.column_names[0]]: row for row in rows}.values())
            rows += [rows[3]] * (len(rows) // 2) + rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                output_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(output_dir)
