"""Small input tables covering edge cases. All articles, model replies and malformed files are synthetic test data."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealsift import taxonomy
from dealsift.sources.tables import SCHEMAS, table_path

CONFIG_TABLES = ("keyword_rules", "prompt_templates", "saved_models", "model_weights")

WORD_SEPARATORS = [" "] * 12 + [
    "  ",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    "\N{EM SPACE}",
    "\N{LINE SEPARATOR}",
    "",
]
WORDS = [
    *(
        "private network",
        "PRIVATE NETWORKS",
        "fixed wireless",
        "FWA",
        "slice",
        "deployed",
        "R&D",
        "3.8 GHz",
        "3x8 GHz",
    ),
    *(
        "(advert)",
        "AI",
        "edge AI",
        "j'ai",
        "AI_x",
        "5AI",
        "éai",
        "x²AI",
        "IoT",
        "sensor",
        "sensors",
        "Über",
    ),
    *(
        "über-net",
        "done.",
        "Really?!",
        "so...",
        "$1",
        "${spark.app.name}",
        "{content}",
        "\\",
        "\\n",
        '"',
        '""',
        ",",
    ),
    *(
        "'",
        "%s",
        "📶",
        "N/A",
        "試験",
        "straße",
        "\N{ZERO WIDTH SPACE}",
        "plant",
        "port",
        "the",
        "and",
    ),
]
BLANK_VALUES = [None, "", " ", "\xa0", "\t\n", "NA", "N/A", "null", "None"]
CELL_VALUES = [
    *BLANK_VALUES,
    " N/A",
    "-",
    "0.0",
    "\N{ZERO WIDTH SPACE}",
    "Acme",
    " ACME\xa0",
    "acme",
    "Öko",
    "öko",
    'a "b", c',
]
FLAG_VALUES = [None, None, "1", "1.0", "TRUE", "true", " 1", "0", "2", "x", "1.00", ""]
VERDICT_LINES = [
    *["Relevance: Y"] * 9,
    *(
        "Relevance: N",
        'Relevance: "Y"',
        "**Relevance:** Y",
        "relevance: Y",
        "Relevance:\xa0\n Yes",
        "Relevance:",
    ),
    *(
        "Topic Category: Private Networks",
        "Topic Category: FIXED WIRELESS and private network",
        "Topic Category:",
    ),
    *(
        "Topic Category: fixed wireless",
        "Topic Category:\tNetwork Slicing ",
        "Topic Category: FWA",
    ),
    *(
        "News Category: R&D",
        "News Category: r&d\xa0",
        "News Category: Test/Trials",
        "News Category: ",
    ),
    *(
        "Reason: a\x85b",
        "Reason:",
        "Reason:  plain \r",
        "No Reason: here",
        "Reason: No reason provided",
    ),
]
CSV_HEADERS = [
    "Description",
    "a,Description,a,Description,",
    '"Description","x,y",b',
    "description,b",
    "",
]
CSV_FRAGMENTS = [
    ",",
    ",",
    "\n",
    "\r\n",
    "\r",
    '"',
    '""',
    '"a,\r\nb"',
    '"x""y"z',
    "AI port",
    "NA",
    " ",
    "\\",
    "0001",
]

# Timestamps around day, week, month and quarter boundaries in UTC.
_BASE_TIMESTAMPS = [
    datetime(2024, month, 1, tzinfo=timezone.utc) for month in (4, 7, 9)
]
_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (-1e-6, 0, 0.4, 0.999999, 1, 1.4, 2, 86_400, 86_400.000001)
]


def random_text(rng: Random, max_words: int = 25) -> str:
    return "".join(
        rng.choice(WORDS) + rng.choice(WORD_SEPARATORS)
        for _ in range(rng.randint(1, max_words))
    )


def random_csv_body(rng: Random) -> str:
    header = rng.choice(CSV_HEADERS)
    prefix = rng.choice(["", "", "\N{ZERO WIDTH NO-BREAK SPACE}", "\r\n"])
    return (
        prefix
        + header
        + "\n"
        + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 12)))
    )


def build_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        **_news(rng),
        **_build_tracker_tables(rng),
        **_build_submission_tables(rng),
        **_build_model_tables(rng),
        "sheet_rows": [
            row
            for workbook_id in range(24)
            for row in _build_workbook_rows(rng, workbook_id)
        ],
    }


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_rows(table_path(str(folder), name), name, rows)
    return str(folder)


def write_rows(path: str | Path, table: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(_BASE_TIMESTAMPS) + rng.choice(_OFFSETS)


def _random_description(rng: Random) -> str | None:
    return rng.choices(
        [random_text(rng), rng.choice(BLANK_VALUES), "port " * 511 + "ai sensor", "?!"],
        [12, 4, 1, 1],
    )[0]


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Shuffle the rows after adding duplicates, including one hot row that makes up about a third of the result."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[-1]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _news(rng: Random) -> dict[str, list[dict]]:
    texts = [
        None,
        "",
        "123456789",
        "1234567890",
        " " * 10,
        "📶" * 9,
        "N/A",
        "FWA deployed " * 60,
        "FWA deployed. " * 70,
    ]
    texts += [random_text(rng, rng.choice([8, 25, 200])) for _ in range(140)] + [
        "FWA deployed with AI."
    ]
    articles = [
        {
            "article_id": article_id,
            "article_text": text,
            "headline": random_text(rng, 3),
            "outlet": rng.choice([None, "", "a.example", "A.example"]),
            "url": rng.choice([None, "", *(f"url-{number}" for number in range(25))]),
            "published_at": rng.choice(
                [
                    None,
                    _random_timestamp(rng),
                    datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
                ]
            ),
            "received_at": _random_timestamp(rng),
        }
        for article_id, text in enumerate(texts, -3)
    ]
    calls = []
    for call_id in range(900):
        verdict = rng.choice(["\n", "\n", "\r\n", " "]).join(
            rng.choices(VERDICT_LINES, k=rng.randint(2, 7))
        )
        summaries = [
            random_text(rng),
            random_text(rng, 130),
            "**SUMMARY: x",
            " summary:\n",
            rng.choice(BLANK_VALUES),
        ]
        stage, reply = rng.choice(
            [("evaluation", verdict), ("summary", rng.choice(summaries))]
        )
        calls.append(
            {
                "call_id": call_id,
                "article_id": rng.randint(-3, 150),
                "stage": stage,
                "called_at": _random_timestamp(rng),
                "account": rng.choice(
                    [None, "", "busy", "busy", f"rare-{rng.randint(0, 30)}"]
                ),
                "reply_text": reply if rng.random() < 0.95 else None,
                "error_text": rng.choice([None] * 20 + ["", "Quota", "quota"]),
            }
        )
    keywords = {
        "tech": [
            ("AI/ML", "AI"),
            ("edge computing", "edge AI"),
            ("IoT", "sensor"),
            ("IoT", "IoT"),
            ("o'dd, $", "über"),
        ],
        "topic": [
            ("private", "private network"),
            ("fixed", "FWA"),
            ("private", "slice"),
            ("fixed", "fixed wireless"),
        ],
        "news": [("research", "R&D"), ("spectrum", "3.8 GHz"), ("rollout", "deployed")],
        "exclude": [("promotion", "(advert)")],
    }
    rules = [
        {"kind": kind, "category": category, "keyword": keyword}
        for kind in keywords
        for category, keyword in keywords[kind]
    ]
    return {
        "articles": _shuffle_with_duplicates(rng, articles),
        "model_replies": _shuffle_with_duplicates(rng, calls),
        "keyword_rules": [
            {"rule_id": rule_id, **rule} for rule_id, rule in enumerate(rules)
        ][::-1],
        "prompt_templates": [
            {
                "stage": "evaluation",
                "template_text": 'It\'s 100% \\d ${spark.app.name} $1\n{content}\n"Say" \\%',
            },
            {"stage": "summary", "template_text": "{content} in short:"},
        ],
    }


def _build_tracker_tables(rng: Random) -> dict[str, list[dict]]:
    entries = [
        {
            "entry_id": entry_id,
            "description": _random_description(rng),
            **{
                taxonomy.LABEL_COLUMNS[label]: rng.choice(CELL_VALUES)
                for label in taxonomy.FREE_TEXT_LABELS
            },
            **{
                column: rng.choice(FLAG_VALUES)
                for column in taxonomy.TICK_COLUMNS.values()
            },
            "vendor": None,
            "activity": "always",
            "source_url": rng.choice(
                [None, "", *(f"url-{number}" for number in range(15, 40))]
            ),
            "entered_at": rng.choice([None, _random_timestamp(rng)]),
        }
        for entry_id in rng.sample(range(-5, 115), 120)
    ]
    logit_rows = []
    for run_id, epoch, entry_id in (
        (r, e, i) for r in (1, 2) for e in range(1, 2 * r) for i in range(60, 120)
    ):
        values = [
            0.0,
            -0.0,
            0.5,
            -0.5,
            800.0,
            -800.0,
            0.01,
            *(rng.gauss(0, 2) for _ in range(7)),
        ]
        logits = rng.choices(values, k=18)
        invalid_logits = [
            None,
            logits[1:],
            [*logits, 0.0],
            *([*logits[1:], value] for value in (None, math.nan, -math.inf)),
        ]
        sampled_logits = rng.choice([logits] * 30 + invalid_logits)
        logit_rows.append(
            {
                "entry_id": entry_id,
                "run_id": run_id,
                "epoch": epoch,
                "logits": sampled_logits,
            }
        )
    tied_epoch_rows = [
        {**row, "run_id": 3, "epoch": epoch}
        for row in logit_rows
        if row["run_id"] == 1
        for epoch in (1, 2, 3)
    ]
    return {
        "tracker": entries,
        "eval_logits": _shuffle_with_duplicates(rng, logit_rows + tied_epoch_rows),
    }


def _build_workbook_rows(rng: Random, workbook_id: int) -> list[dict]:
    headings = [
        *taxonomy.HEADING_TO_COLUMN,
        "Description",
        "IoT",
        "ai",
        "Country ",
        "Notes",
        "Notes",
        None,
        "NA",
    ]
    if workbook_id % 2:
        dropped_headings = rng.sample(headings, 3)
        headings = [
            heading for heading in headings if heading not in dropped_headings
        ] + [None] * 12
    header = ["Description", "AI", None, *rng.sample(headings, len(headings))]
    sheet_name = "data" if workbook_id == 4 else "Data"
    header_row = 6 if workbook_id == 6 else 5
    rows = {4: ["Title"], header_row: [] if workbook_id == 8 else header}
    for row_no in range(header_row + 1, header_row + rng.randint(1, 9)):
        rows[row_no] = rng.choices(
            [*CELL_VALUES, *FLAG_VALUES, random_text(rng)],
            k=rng.choice([0, 3, 20, 49, 55, 55]),
        )
    data_sheet_rows = [
        {"sheet_name": sheet_name, "row_no": row_no, "cells": cells}
        for row_no, cells in rows.items()
    ]
    notes_sheet_rows = [
        {"sheet_name": "Notes", "row_no": row_no, "cells": header} for row_no in (5, 6)
    ]
    return [
        {"workbook_id": workbook_id, **row}
        for row in data_sheet_rows + notes_sheet_rows
    ]


def _build_submission_tables(rng: Random) -> dict[str, list[dict]]:
    descriptions = [
        {
            "row_id": row_id,
            "description": _random_description(rng),
            "item_id": rng.choice([0, rng.randint(0, 40), rng.randint(0, 40)]),
            "desk": rng.choice([None, "", "north", "North"]),
            "submitted_at": rng.choice(
                [None, _random_timestamp(rng), _random_timestamp(rng)]
            ),
        }
        for row_id in rng.sample(range(-5, 115), 120)
    ]
    bodies = [
        None,
        "",
        "\r\n\n",
        "Description",
        '"Description',
        *(random_csv_body(rng) for _ in range(150)),
    ]
    file_names = ["a.csv"] * 12 + ["a.xlsx", "a.xls", "a.CSV", "a.csv\n", "csv"]
    files = [
        {
            "file_id": file_id,
            "file_name": rng.choice(file_names),
            "uploaded_at": _random_timestamp(rng),
            "body": body,
        }
        for file_id, body in enumerate(bodies)
    ]
    return {"new_descriptions": descriptions, "upload_files": files}


def _build_model_tables(rng: Random) -> dict[str, list[dict]]:
    def random_coefficients() -> list[float]:
        return [rng.choice([-64, -5, 0, 0, 5, 64]) / 64 for _ in taxonomy.LABELS]

    models = [
        {
            "model_id": model_id,
            "model_name": f"it's model {model_id}",
            "model_path": f"models\\{model_id}",
            "saved_at": _random_timestamp(rng),
            "label_names": rng.sample(taxonomy.LABELS, 18),
            "biases": random_coefficients(),
        }
        for model_id in (7, 10, 2, 1)
    ]
    vocabulary = [
        "ai",
        "sensor",
        "über",
        "試験",
        "straße",
        "x²ai",
        "3",
        "x",
        "the",
        "n",
        "fwa",
    ]
    weights = [
        {
            "model_id": model_id,
            "token": token,
            "weights": [2 * value for value in random_coefficients()],
        }
        for model_id in (2, 7, 10)
        for token in ["port", *rng.sample(vocabulary, 9)]
    ]
    return {"saved_models": models, "model_weights": weights}
