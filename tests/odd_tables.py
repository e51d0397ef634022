"""Small versions of the standard tables, focused on edge cases. All test data is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

from skiprank.queries.tables import SCHEMAS
from skiprank.schemas import DOCUMENT_COLUMNS, FEATURES
from tests.support import write_table

START_TIME = datetime(2025, 3, 30, 23, 30)
QUERIES = [
    "glucose in blood",
    "Glucose in Blood",
    "glucose_in blood",
    " urea\u00a0in\turine ",
    "amine amine serum",
    'a/b, "c" \\ ../%41 検体 plasma',
    "a very long query whose sheet name is cut, one",
    "a very long query whose sheet name is cut, two",
    "x.csv 😀",
    " ",
    "",
]
NAMES = [
    "Glucose [Mass/volume] in Blood",
    "GLUCOSE glucose in Serum or Plasma",
    'Urea, "fasting"\nin Urine',
    "line\r\nbreak and lone\rreturn",
    "\u00a0 Écréatinine_2 в крови\t",
    "# not a comment \\",
    "amine " * 900,
    "C",
    " ",
    "",
    None,
]
COMPONENTS = ["Glucose", "Urea/Creatinine", "Amine^2H", "😀a😀b", "K", "", None]
SYSTEMS = [
    "Blood",
    "Bld",
    "Ser/Plas",
    "Serum/Plasma",
    " BLD\u00a0/ Urine\t",
    "Ser//Ur/",
    "Bld^Pack",
    "x/X/x",
    "/",
    " ",
    None,
]
PROPERTIES = ["MCnc", "SCNC/cnt", "mass concentration", "Odd", "", None]
IDS = [f"{n}-{n % 7}" for n in range(1975, 1999)] + ["é-1", "Ａ-1", "😀-1", " 1"]


def write_all_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    catalog = [(doc_id, *_make_text_fields(rng)) for doc_id in IDS]
    features = _features(rng, catalog)
    rows_by_table = {
        "lab_catalog": catalog,
        "catalog_revisions": _make_revisions(rng, catalog),
        "sheet_rows": _make_sheet_rows(rng, catalog),
        "csv_files": _files(rng, features),
        "feature_rows": features,
        "stored_pairs": _make_pairs(rng),
        "click_log": _make_click_log(rng),
        "query_vocab": _make_vocabulary(),
        "code_phrases": _make_code_phrases(),
        "search_queries": list(
            enumerate([*QUERIES, None, QUERIES[0], "k", "urea in blood.*"])
        ),
        "rank_models": _models(rng),
        "documents": list(enumerate(NAMES * 2)),
        "benchmark": list(enumerate([*QUERIES, "nothing known", NAMES[0]])),
    }
    for name, schema in SCHEMAS.items():
        rng.shuffle(rows_by_table[name])
        write_table(folder / f"{name}.parquet", rows_by_table[name], schema)
    return str(folder)


def format_csv(records: list, line_terminator: str = "\n") -> str:
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return line_terminator.join(lines) + line_terminator


def _make_text_fields(rng):
    return tuple(map(rng.choice, (NAMES, COMPONENTS, SYSTEMS, PROPERTIES)))


def _features(rng, catalog):
    rows = []
    for query, size in zip(QUERIES, [26, 12, 3, 14, 1, 5, 2, 2, 4, 0, 6], strict=True):
        for entry in catalog[:size]:
            values = [v for _ in range(3) for v in (rng.randrange(3), rng.random())]
            baseline = rng.choice([0.0, 0.0, 0.3, 0.1 + 0.2, 2.5e-05, rng.random()])
            values = rng.choice([values, values, [1, 0.5] * 3])
            rows.append((query, *entry, *values, rng.randrange(2), 1e6 + 0.1, baseline))
    return rows + rows[:3] + [rows[5]] * 40


def _make_revisions(rng, catalog):
    rows = [(0, START_TIME, False, *catalog[1])]
    for revision_id in range(1, 30):
        doc_id = rng.choice([*IDS[2:10], "new-1", "new-2", None])
        revised_at = START_TIME + timedelta(days=rng.randrange(3))
        rows.append(
            (
                revision_id,
                revised_at,
                rng.random() < 0.3,
                doc_id,
                *_make_text_fields(rng),
            )
        )
    return rows + rows[:4]


def _make_sheet_rows(rng, catalog):
    header = list(DOCUMENT_COLUMNS)

    def make_body(size):
        rows = [list(rng.choice(catalog)) for _ in range(size)]
        return rows + [
            None,
            [],
            [None, "x"],
            [""],
            ["7-7"],
            [*catalog[0], "more"],
            header,
        ]

    sheets = [[[f"Query: {query}"], [], header, *make_body(6)] for query in QUERIES]
    sheets += [
        [
            ["Query:\u00a0Query: glucose in blood "],
            ["note"],
            ["My LOINC_NUM", "b"],
            *make_body(70),
        ],
        [["Query: Glucose in blood"], header, [None], [""]],
        [["query: lower case"], header, *make_body(2)],
        [["Query: no header"], list(catalog[0])],
        [header, *make_body(2)],
        [None, header, *make_body(2)],
        [["Query: t o %"], header, ["1-1", "C"]],
    ]
    names = [
        "old GLUCOSE IN BLOOD",
        "glucose in blood",
        "",
        "in",
        "x.csv 😀 more",
        "😀",
        QUERIES[6],
    ]
    return [
        (
            2**40 + sheet_idx,
            2 * row_idx + 1,
            names[sheet_idx % 7][:31],
            sheet_idx % 2 == 0,
            cells,
        )
        for sheet_idx, sheet in enumerate(sheets)
        for row_idx, cells in enumerate(sheet)
    ]


def _files(rng, features):
    columns = [*DOCUMENT_COLUMNS, *FEATURES]
    dirty_values = [
        "",
        "#ERR",
        " 1",
        "1.",
        ".5",
        "+3",
        "1e3",
        "NaN",
        "1d",
        "٣",
        "1\n",
        "9" * 20,
    ]
    flags = ["True", "False", "False", "FALSE", "tRUE", "", "1", " true"]

    def make_csv(header, records):
        column_order = rng.sample(range(len(header)), len(header) - rng.randrange(2))
        header, *records = (
            [row[i] for i in column_order] for row in [header, *records]
        )
        records = [
            rng.choice([row] * 5 + [row[:-2], [*row, "x"], []]) for row in records
        ]
        text = format_csv([header, *records], rng.choice(["\n", "\r\n"]))
        return rng.choice([text, "\n" + text, text.rstrip("\r\n")])

    def sample_rows(size):
        rows = [list(row[1:]) for row in rng.choices(features, k=size)]
        for row in rows[::3]:
            row[rng.choice([0, 5, 6])] = rng.choice(dirty_values)
        return rows

    def make_log_csv(size):
        return make_csv(
            [*columns, "clicked"], [[*r, rng.choice(flags)] for r in sample_rows(size)]
        )

    pairs = [
        ["q", "1-1", "2-2", label]
        for label in ["1", "+1", "01", "0", "one", "", "9" * 20]
    ]
    pairs += [
        ["q,\n", "", "2-2", "1"],
        ["q", "1-1"],
        ["q", "1-1", "2-2", "1", ""],
        [" "],
    ]
    names = ["glucose_in_blood.csv", "a.csv.csv", "é +%41.csv", "b.csv.bak", "c.CSV"]
    files = [
        ("click_logs", names[n % 5], make_log_csv(45 if n == 10 else 9))
        for n in range(14)
    ]
    files += [("click_logs", "a.csv.csv", None), ("click_logs", "empty.csv", "")]
    files += [("click_logs", "head.csv", make_log_csv(0))]
    files += [
        ("feature_rankings", name, make_csv(columns, sample_rows(8))) for name in names
    ]
    files += [
        ("feature_rankings", "x.csv", text) for text in (None, "", "name_length,a b\n")
    ]
    files += [
        ("catalog", "c.csv", make_csv([c.upper() for c in columns], sample_rows(9)))
        for _ in "abc"
    ]
    files += [("pairs", "p.csv", format_csv([["query", "a", "b", "label"], *pairs]))]
    return [
        (file_id, folder, name, START_TIME + timedelta(hours=file_id % 4), content)
        for file_id, (folder, name, content) in enumerate(files)
    ]


def _make_pairs(rng):
    rows = [
        (query, rng.choice([*IDS[:size], None]), rng.choice([*IDS[:size], "unknown"]))
        for query, size in zip(
            [*QUERIES, "unknown"], [28, 6, 3, 8, 2, 5, 2, 2, 4, 2, 4, 2]
        )
        for _ in range(3 * size)
    ]
    rows += [(QUERIES[0], IDS[0], IDS[1])] * 90
    return [(2**41 + row_idx, *row) for row_idx, row in enumerate(rows)]


def _make_click_log(rng):
    rows = []
    for list_id in range(60):
        query = rng.choice([*QUERIES, *QUERIES[:1] * 6])
        shown_at = START_TIME + timedelta(hours=11 * list_id)
        for position in range(1, 75 if list_id == 9 else rng.randrange(2, 9)):
            delay = timedelta(
                hours=rng.choice([0, 0, 24, -3, 70]), microseconds=position % 2
            )
            clicked = rng.choice([True, False, False, False, None])
            impression = (list_id - 5, position, query, rng.choice(IDS[:12]), clicked)
            row = (
                *impression,
                None if list_id % 13 == 3 else shown_at,
                shown_at + delay,
            )
            rows += [row] * rng.choice([0, 1, 1, 1, 1, 1, 2])
    return rows + rows[:1] * 100


def _make_vocabulary():
    components = [
        "glucose",
        "urea",
        "amine",
        "white blood cells",
        " k ",
        "glucose",
        "$1\\",
    ]
    templates = [
        "{component} in {system}",
        "{system} {component} {system}",
        "plain {component}",
    ]
    return [
        *(("component", term) for term in components),
        *(("system", term) for term in ["blood", "serum", "plasma", "urine", "urine"]),
        *(("template", term) for term in templates),
        *(
            ("original", term)
            for term in ["glucose in blood", "cell count", "cell count"]
        ),
    ]


def _make_code_phrases():
    systems = {"bld": "blood", "ser": "serum", "plas": "plasma", "ur": "urine"}
    properties = {"mcnc": "mass concentration", "cnt": "count", "x": "not a system"}
    return [("system", *item) for item in systems.items()] + [
        ("property", *item) for item in properties.items()
    ]


def _models(rng):
    features_by_model = {
        "current": FEATURES,
        "previous": FEATURES[::-1],
        "Odd/../name": FEATURES[-1:],
        "legacy": ("name_length", *FEATURES[:2]),
    }
    return [
        (
            model,
            feature,
            position,
            rng.random(),
            0.1 + rng.random(),
            rng.randint(-2, 2) / 4,
        )
        for model, features in features_by_model.items()
        for position, feature in enumerate(features, 1)
    ]
