"""Small, deliberately dirty input tables. All data is synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

PATHS = [
    "in/01/DIR A.xlsx",
    "in/02/DIR A.xlsx",
    "in/02/DIR A.XLSX",
    "in/03/dir  a_squads_atualizadas.xlsx",
    "in/03/B+C 100% AÇÃO.v2_squads_atualizadas_squads_atualizadas.xlsx",
    "../up/[x]*?:=#.csv",
    "in/.hidden",
    "in/dot.",
    "007",
    "",
    "long/" + "é" * 300 + ".xlsx",
]
COMMUNITIES = ["CYBER SECURITY"] * 20
COMMUNITIES += [
    " cyber\xa0 security\n",
    "CYBER\N{ZERO WIDTH SPACE} SECURITY",
    "X",
    " ",
    "",
    None,
]
TRAINS = ["RT 1"] * 6 + ["RT 2", "RT 2", "rt 1", "RT 1 ", "RT/3", "NA", "", None]
SQUADS = ["S1"] * 4 + [
    "S2",
    "s2",
    "S\x01 _x0041_",
    "😀",
    "\N{FULLWIDTH TILDE}",
    "",
    None,
]
SQUADS += ["SQUAD NAOIDENTIFICADA"] * 3 + [
    " squad\tnaoidentificada",
    "SQUAD NAO IDENTIFICADA",
]
ACRONYMS = ["ABC"] * 8 + [
    " abc",
    "ABD",
    "AB",
    "AABC",
    "ACB",
    "AÇB",
    "XYZ",
    "xy",
    "123",
    "A😀C",
    " ",
    "",
    None,
]
INDICATORS = ["I1"] * 6 + ["I2", "I2", "i1", "I1 ", "Í3", "", None]
REQUIREMENTS = ["R1"] * 5 + ["R2"] * 3 + ["r1", " R2", 'R "3", =1', "", None]
STATUSES = (
    ["PASSED"] * 5
    + ["FAILED"] * 6
    + [" passed", "Percentual obtido", "PERCENTUAL\xa0OBTIDO", "SKIPPED", None]
)
QUANTITIES = ["1", "2", "3"] * 8
QUANTITIES += [
    "0",
    "-2",
    "2.5",
    " 4\t",
    "1e2",
    "+.5",
    "5.",
    "900",
    "1e999",
    "85,5",
    "NaN",
    "",
    None,
]
NOTES = [None] * 8 + ["", " ", "NaN"]
NOTES += [
    '"',
    '""',
    "a\\",
    '\\"',
    "a\r\nb",
    "a\rb",
    "\r",
    "\n",
    "#x",
    "=1+1",
    "\x00",
    "ü" * 30_000,
]
WEIGHTS = ["50", "25", " 12.5 ", "100", "0", "-10", "trinta", None]


def write_edge_case_tables(folder: Path, seed: int = 1, empty: bool = False) -> str:
    """Write all tables except the workbooks and CSV exports. If `empty`, only weights and requests have rows."""
    rng = random.Random(seed)
    data_tables = {
        "measurements": _generate_sheet_rows(rng, PATHS, 2500),
        "resent_measurements": _generate_resent_rows(rng),
        "acronym_owners": [
            {"entry_id": n, **_generate_owner(rng, ACRONYMS[7:12] + ["", None])}
            for n in range(40)
        ],
        "owner_edits": _generate_owner_edits(rng),
        "team_ratings": _generate_ratings(rng),
    }
    config_tables = {
        "pillar_config": _generate_pillars(rng),
        "weight_drafts": _generate_drafts(),
        "run_requests": _generate_requests(),
    }
    for name, rows in {**data_tables, **config_tables}.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows).slice(
            0, 0 if empty and name in data_tables else None
        )
        fields = (
            (
                field.with_type(pa.int32())
                if field.name in ("revision", "pillar_count")
                else field
            )
            for field in table.schema
        )
        pq.write_table(table.cast(pa.schema(fields)), folder / f"{name}.parquet")
    return str(folder)


def _random_timestamp(rng: random.Random) -> datetime:
    # Use few distinct timestamps to force ties between checks. April has no data, and 7 September 00:30 does not
    # exist in the test session's time zone.
    return datetime(
        2025,
        rng.choice([1, 2, 3, 5, 6, 7, 8, 9, 12]),
        rng.choice([7, 28]),
        0,
        30,
        0,
        250_000,
    )


def _generate_sheet_rows(
    rng: random.Random, paths: list[str], n_rows: int
) -> list[dict]:
    pools = {
        "directorate_declared": ["DIR A", " dir a", "other", None],
        "community": COMMUNITIES,
        "release_train": TRAINS,
        "squad": SQUADS,
        "acronym": ACRONYMS,
        "indicator": INDICATORS,
        "requirement": REQUIREMENTS,
        "status": STATUSES,
        "quantity": QUANTITIES,
        "note": NOTES,
    }
    rows = []
    for row_number in range(2, n_rows + 2):
        path = rng.choice(paths)
        row = {
            "source_path": path,
            "source_row": row_number,
            **{name: rng.choice(pool) for name, pool in pools.items()},
        }
        row["measured_at"] = _random_timestamp(rng) if rng.random() < 0.9 else None
        if rows and rng.random() < 0.05:
            row = {**rng.choice(rows), "source_path": path, "source_row": row_number}
        row["delivered_at"] = datetime(2025, 2, 1) + timedelta(
            days=30 * len(path) % 330, hours=row_number % 3
        )
        rows += [row] * rng.choice([1] * 12 + [2, 3])
    return rows


def _generate_resent_rows(rng: random.Random) -> list[dict]:
    paths_by_revision = {
        3: PATHS[:1],
        1: [*PATHS[:2], "", "new/DIR N.xlsx"],
        2: PATHS[:2],
    }
    return [
        {**row, "revision": n}
        for n, paths in paths_by_revision.items()
        for row in _generate_sheet_rows(rng, paths, 12)
    ]


def _generate_owner(rng: random.Random, acronyms: list) -> dict:
    return {
        "acronym": rng.choice(acronyms),
        "squad": rng.choice(["S1", " s1 ", "S9", "SQUAD NAOIDENTIFICADA", " ", None]),
        "release_train": rng.choice(["RT 1", "RT  9\xa0", "RT 2", ""]),
    }


def _generate_owner_edits(rng: random.Random) -> list[dict]:
    edits = [
        {
            "edit_id": n,
            "edited_at": _random_timestamp(rng),
            "removed": rng.random() < 0.3,
            **_generate_owner(rng, ACRONYMS[6:]),
        }
        for n in range(35)
    ]
    return edits + edits[:5]


def _generate_ratings(rng: random.Random) -> list[dict]:
    rating_values = [10.0, 35.5, 60.0, 90.0, float("nan"), float("inf"), None]
    return [
        {
            "rating_id": n,
            "release_train": rng.choice(TRAINS),
            "squad": rng.choice(SQUADS),
            "rating": rng.choice(rating_values),
        }
        for n in range(40)
    ]


def _generate_pillars(rng: random.Random) -> list[dict]:
    def make_indicator(name, requirements):
        weighted_requirements = requirements and [
            req and {"requirement": req, "requirement_weight": rng.choice(WEIGHTS)}
            for req in requirements
        ]
        return {
            "indicator": name,
            "indicator_weight": rng.choice(WEIGHTS[:4]),
            "requirements": weighted_requirements,
        }

    entries = [
        (
            "P1",
            "50",
            [
                make_indicator("empty", []),
                make_indicator("I1", ["R1", None, "R2", "R1"]),
                None,
                make_indicator("I2", ["R1"]),
            ],
        ),
        (
            "P2",
            "25",
            [
                make_indicator("I2", ["R2", "never"]),
                make_indicator("none", None),
                make_indicator(None, ["R1"]),
            ],
        ),
        ("P2", "12.5", [make_indicator("I1", ["R2"]), make_indicator(" Í3", ["R1"])]),
        (None, "10", [make_indicator("i1", ["r1"])]),
        ("P3", "dez", [make_indicator("Í3", ["R2"])]),
        ("Unused", "5", []),
        ("Unset", None, None),
    ]
    return [
        {
            "pillar_no": 10 * n,
            "pillar": name,
            "pillar_weight": weight,
            "indicators": indicators,
        }
        for n, (name, weight, indicators) in enumerate(entries)
    ]


def _generate_drafts() -> list[dict]:
    def make_draft_json(indicator, requirements):
        entry = {
            "Indicador": indicator,
            "Peso Indicador %": "50",
            "Requisitos": requirements,
            "other": {"a": 1},
        }
        return json.dumps(
            [
                {},
                {
                    "Pilar": "Pé",
                    "Peso Pilar %": 1e2,
                    "Indicadores": [{"Requisitos": None}, entry],
                },
            ]
        )

    mixed_type_requirements = [
        {"Requisito": "R1", "Peso Requisito %": weight}
        for weight in (25, " 12.5", True, None, [1], "x")
    ]
    bodies = [
        make_draft_json("I1", [*mixed_type_requirements, {}]),
        make_draft_json("unmeasured", mixed_type_requirements),
        make_draft_json("I1", []),
        "[]",
        make_draft_json("I1", mixed_type_requirements)[:-9],
        "{}",
        "",
        None,
    ]
    return [
        {"draft_id": n, "title": "same", "body": body} for n, body in enumerate(bodies)
    ]


def _generate_requests() -> list[dict]:
    settings = [
        (None, None, None, None),
        ("", "", "-1", 1),
        (" Dir\xa0A ", "cyber  security", "Data", 32),
        (" ", " ", "0", 155),
        ("nowhere", None, "1", 0),
        ("any", "any", "+1", -3),
        (None, "extinct", None, 4000),
        ("b+c 100% ação.v2_squads_atualizadas", "x", None, 5000),
    ]
    columns = ("directorate", "community", "sheet", "pillar_count")
    return [
        {"request_id": n, **dict(zip(columns, values, strict=True))}
        for n, values in enumerate(settings)
    ]
